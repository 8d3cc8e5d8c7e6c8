"""Bronze layer: exactly-once ingestion of unmodified source rows."""
