"""Traffic counter pipelines: ingestion, feature engineering and volume regressor tuning."""
