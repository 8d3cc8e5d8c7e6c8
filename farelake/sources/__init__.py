"""Data sources and sinks: declared schemas, files, databases and lake tables."""
