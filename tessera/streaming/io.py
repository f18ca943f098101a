"""Stream sources and the change-table sink shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import SCHEMAS

BATCH_COL = "_batch"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``folder``: a file or folder ``<name>.parquet``, and for files that
    arrive one by one ``<name>-`` followed by a number."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-[0-9]*}}.parquet")


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("upto", T.LongType()),
    T.StructField("folder", T.StringType()),
])


def append_changes(df: DataFrame, batch_id: int, path: str) -> None:
    """Append one batch's changed rows under ``path/_batch=<id>``; a replayed batch writes the
    same rows again, which readers collapse."""
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH_COL).parquet(path)


def _latest_snapshot(spark: SparkSession, path: str):
    try:
        rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{path}_snapshots/_log").orderBy(F.col("upto").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return rows[0] if rows else None


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row per key over all appended batches (empty when none yet).

    When a compacted snapshot exists, only batches after it are read; the batch folders
    before it are pruned from the scan."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    snap = _latest_snapshot(spark, path)
    try:
        changes = spark.read.schema(full).parquet(path)
        if snap is not None:
            changes = changes.where(F.col(BATCH_COL) > F.lit(snap["upto"]))
    except AnalysisException:
        changes = None
    if snap is not None:
        base = spark.read.schema(full).parquet(f"{path}_snapshots/{snap['folder']}")
        changes = base if changes is None else base.unionByName(changes)
    if changes is None:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.names if c not in keys]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return changes.groupBy(*keys).agg(newest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*schema.names)


def compact_changes(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, upto: int) -> None:
    """Write the newest row per key over batches up to ``upto`` as a snapshot, then record it;
    later reads start from the snapshot. Nothing is removed: old batch folders stay, they are
    just no longer read."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    latest = read_latest(spark, path, keys, schema)
    upto_rows = spark.read.schema(full).parquet(path).where(F.col(BATCH_COL) > F.lit(upto))
    if not upto_rows.isEmpty():
        raise ValueError("compaction must not pass batches written after its bound")
    folder = f"upto-{upto:010d}-{uuid.uuid4().hex}"
    latest.withColumn(BATCH_COL, F.lit(upto).cast("long")).write.mode("errorifexists").parquet(f"{path}_snapshots/{folder}")
    spark.createDataFrame([(upto, folder)], SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}_snapshots/_log")


def append_and_maybe_compact(df: DataFrame, batch_id: int, path: str, keys: Sequence[str], schema: T.StructType,
                             compact_every: int | None) -> None:
    """``append_changes``, compacting after every ``compact_every``-th batch."""
    append_changes(df, batch_id, path)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_changes(df.sparkSession, path, keys, schema, batch_id)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now through ``on_batch``, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_file_sink(stream: DataFrame, checkpoint: str, path: str) -> None:
    """Append rows to Parquet files under ``path``; exactly once through the sink's log."""
    query = (
        stream.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
