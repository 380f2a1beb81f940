"""Raw export schemas, readers and ingest jobs with quarantine."""
