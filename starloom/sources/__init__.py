"""Data sources for all jobs, read from raw files or Parquet with explicit schemas."""
