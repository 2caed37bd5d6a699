"""Batch jobs, grouped by subject area.

Every job is a function that takes a SparkSession and a ``source`` folder and returns a DataFrame. Jobs that write
tables also take a ``target`` folder; without one, the tables only last for the lifetime of the Spark application.
"""
