"""Extract trial metrics from tuning logs, then select and register the best trials."""
