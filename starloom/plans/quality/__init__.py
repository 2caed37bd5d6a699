"""Data quality reports on star schema and mart constraints, and on feed delivery."""
