"""Streaming jobs that update tables incrementally as files arrive.

Late data is never dropped, so there is no watermark and Spark's state store is unused. State lives in the tables
themselves: each micro-batch appends to the large tables and rewrites only the affected partitions of the others.

By default a job processes the available files and stops, which suits scheduled runs. With a trigger ``interval`` such
as ``"5 minutes"`` it keeps running. ``files_per_batch`` limits the micro-batch size.
"""
