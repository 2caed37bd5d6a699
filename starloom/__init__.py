"""Spark jobs that turn raw logs, catalogues, prices and tweets into validated star schemas and reports."""

__version__ = "0.1.0"
