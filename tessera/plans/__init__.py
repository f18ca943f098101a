"""Jobs: one function per job, taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``. Constants named
``*_SQL`` state the same results in plain SQL over those tables, as an independent check.
"""
