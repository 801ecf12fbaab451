"""Data sources and sinks: topics, folders and catalog tables."""
