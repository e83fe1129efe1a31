"""Structured Streaming jobs. They reuse the batch logic and resume from a checkpoint."""
