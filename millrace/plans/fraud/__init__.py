"""Train, validate and register a fraud classifier from raw card transaction exports."""
