"""Data sources and sinks: schemas, topics, directories and stored tables."""
