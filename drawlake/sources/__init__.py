"""Data sources and sinks: files, topics and catalog tables."""
