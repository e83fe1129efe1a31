"""Detect manual changes in cloud audit records and generate alerts for them."""
