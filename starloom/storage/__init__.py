"""Table storage for jobs: plain Parquet, CSV or JSON directories on any Hadoop-compatible file system."""
