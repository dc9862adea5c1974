"""Reading and landing data: raw table schemas and readers, CSV extract
ingestion and export, incremental loading of new files, stored tables."""
