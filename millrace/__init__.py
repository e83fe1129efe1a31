"""Spark jobs that turn raw card, traffic, order and audit data into features, models and alerts."""

__version__ = "0.1.0"
