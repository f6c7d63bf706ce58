"""Named jobs: each reads the landed tables of a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet
file (or folder) per table: ``routes``, ``report_log``, ``log_exports``,
``feed_responses`` and ``change_topic``.
"""
