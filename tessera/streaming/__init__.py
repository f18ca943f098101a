"""Structured Streaming versions of the incremental jobs.

Sources are folders of Parquet files that grow over time (one table's files are selected by
name). Every job runs with a checkpoint location, so a restart resumes after the last
committed micro-batch. Stateful steps are Spark's own: ``dropDuplicates`` for redelivered
rows and update-mode aggregations without a watermark, so late rows still reach their group.
Each batch's changed rows are appended to a change table tagged with the batch id; readers
take the newest row per key, which also makes a replayed batch harmless.
"""
