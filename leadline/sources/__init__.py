"""Data sources and sinks: logs, topics and persisted tables."""
