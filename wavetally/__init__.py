"""Multi-year survey analytics on Apache Spark.

Loads zipped CSV survey waves, harmonises their evolving schemas into one fact table and
runs analyses on it. ``wavetally.jobs`` lists all available jobs.
"""

__version__ = "0.1.0"
