"""Bronze ingestion sources: landed files, relational tables and the event topic."""
