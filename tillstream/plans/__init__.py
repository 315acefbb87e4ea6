"""Batch jobs and reports, one module per subject area.

Each takes a SparkSession and ``source``, the directory of input tables, and returns a DataFrame. Jobs that write
tables also take an ``output`` directory; if it is omitted, they write to scratch space.
"""
