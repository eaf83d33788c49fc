"""Storage layer: Parquet tables with explicit schemas on any Hadoop-compatible file system."""
