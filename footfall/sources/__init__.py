"""Event sources: Parquet datasets, JSON files, the events API and file streams."""
