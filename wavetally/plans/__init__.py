"""Batch jobs and reports.

Each takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also take a
``warehouse`` directory. Where a result can be expressed in SQL, ``sql/`` holds the reference query for the tests.
"""
