"""Writers for directories, keyed tables, topics, chat channels and the model registry."""
