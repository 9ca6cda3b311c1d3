"""Entry points: each job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the source tables as ``<name>.parquet``.  Jobs that write
tables do so in a fresh warehouse folder below the session's shared
checkpoint folder and return the rows read back from it.
"""
