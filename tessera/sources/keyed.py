"""A keyed title table with atomic, versioned updates on plain Parquet.

Rows are keyed by ``row_key`` ('movie' followed by the movie id in decimal). One writer changes
a table at a time (a batch job or one stream); readers may run alongside. Each change to
the table writes a complete new version to its own folder, stored ordered by row key (range
partitioned, sorted within files, so a key-prefix scan skips row groups), and only then
appends one row to the table's commit log. Readers take the newest committed version, so
they never see a half-written one; an interrupted write leaves an unreferenced folder and a
rerun simply commits a fresh version. Batches applied by a stream record the stream's name and
their batch id in the log, so a replayed batch is recognised and skipped.

Layout under the table path:
    _commits/            commit log: version, folder, batch_id, n_rows, committed_at, kind, stream
    v<version>-<uuid>/   a complete snapshot, or (kind 'delta') one batch's latest changes

A stream may commit deltas instead of snapshots; readers merge the newest snapshot with the
deltas after it by the same latest-change-wins rule, and deltas are periodically folded into a
new snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_PREFIX = "movie"
KEY = "row_key"

TABLE_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("stream", T.StringType()),
])

SNAPSHOT, DELTA = "snapshot", "delta"


def row_key(movie_id: Column) -> Column:
    return F.concat(F.lit(KEY_PREFIX), movie_id.cast("string"))


class KeyedTable:
    """Handle on a keyed table stored at ``path`` (any path Spark can write)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: list | None = None
        self._current: list | None = None

    @property
    def _log(self) -> str:
        return f"{self.path}/_commits"

    def _log_frame(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log)
        except AnalysisException:
            return None

    def latest(self, refresh: bool = False):
        """The newest commit (version and folder), or None for a table not yet created.
        Only that one row is brought to the driver, however long the log grows."""
        if self._known is None or refresh:
            log = self._log_frame()
            rows = log.orderBy(F.col("version").desc()).limit(1).collect() if log is not None else []
            self._known = rows
        return self._known[0] if self._known else None

    def _current_commits(self) -> list:
        """The newest snapshot commit and the delta commits after it (at most the compaction
        interval), oldest first. Kept per handle and refreshed by its own commits."""
        if self._current is not None:
            return self._current
        log = self._log_frame()
        if log is None:
            return []
        kind = F.coalesce(F.col("kind"), F.lit(SNAPSHOT))
        snap = log.where(kind == SNAPSHOT).agg(F.max("version")).collect()[0][0]
        if snap is None:
            return []
        self._current = log.where(F.col("version") >= snap).orderBy("version").collect()
        return self._current

    def exists(self) -> bool:
        return self.latest() is not None

    def has_batch(self, batch_id: int, stream: str | None = None) -> bool:
        """Whether this batch of the stream has already been committed."""
        log = self._log_frame()
        return log is not None and not log.where(
            (F.col("batch_id") == batch_id) & F.col("stream").eqNullSafe(F.lit(stream))).limit(1).isEmpty()

    def read(self) -> DataFrame:
        """The current table: the newest snapshot merged with the change deltas committed
        after it (the latest changed_at per key wins, so their order does not matter)."""
        commits = self._current_commits()
        if not commits:
            raise FileNotFoundError(f"no keyed table at {self.path}")
        base = self.spark.read.schema(TABLE_SCHEMA).parquet(f"{self.path}/{commits[0]['folder']}")
        deltas = [c["folder"] for c in commits[1:]]
        if not deltas:
            return base
        changes = self.spark.read.schema(TABLE_SCHEMA).parquet(*[f"{self.path}/{d}" for d in deltas])
        return merge_changes(base, changes.drop(KEY))

    def deltas_since_snapshot(self) -> int:
        return max(len(self._current_commits()) - 1, 0)

    def prefix_scan(self, prefix: str) -> DataFrame:
        """Current rows whose row key starts with ``prefix`` (case-sensitive); the predicate
        reaches the Parquet reader as a pushed ``StringStartsWith`` filter."""
        return self.read().where(F.col(KEY).startswith(prefix))

    def commit(self, rows: DataFrame, batch_id: int | None = None, kind: str = SNAPSHOT,
               stream: str | None = None) -> None:
        """Write ``rows`` as the next version (a full snapshot, or a delta of changed rows),
        then record it in the commit log."""
        last = self.latest()
        version = (last["version"] + 1) if last is not None else 1
        folder = f"v{version:08d}-{uuid.uuid4().hex}"
        ordered = rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMA.fields])
        ordered.repartitionByRange(KEY).sortWithinPartitions(KEY).write.mode("errorifexists").parquet(
            f"{self.path}/{folder}"
        )
        entry = [(version, folder, batch_id, None, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), kind, stream)]
        log_row = self.spark.createDataFrame(entry, COMMIT_SCHEMA)
        log_row.coalesce(1).write.mode("append").parquet(self._log)
        self._known = log_row.collect()
        self._current = None


def keyed_rows(titles: DataFrame) -> DataFrame:
    """Parsed titles as keyed rows with no change time."""
    return titles.select(
        row_key(F.col("movie_id")).alias(KEY), "movie_id", "release_year", "title",
        F.lit(None).cast("timestamp").alias("changed_at"),
    )


def load_titles(table: KeyedTable, titles: DataFrame) -> None:
    """Create the table from ``titles`` when absent; otherwise the loaded keys' rows are
    replaced and all other rows kept. Loading the same titles twice gives the same rows."""
    new = keyed_rows(titles)
    if not table.exists():
        table.commit(new)
        return
    kept = table.read().join(new.select(KEY), KEY, "left_anti")
    table.commit(kept.unionByName(new))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per movie, the change with the greatest changed_at (repeated rows are one change)."""
    best = F.max_by(F.struct("release_year", "title", "changed_at"), F.col("changed_at"))
    return changes.groupBy("movie_id").agg(best.alias("c")).select(
        row_key(F.col("movie_id")).alias(KEY), "movie_id", "c.release_year", "c.title", "c.changed_at"
    )


def title_versions(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Each movie's row from ``titles``, if there is one, and its changes by time, numbered from 1, with the
    interval in which each held. Changes repeated with the same time are one."""
    changes = changes.dropDuplicates(["movie_id", "changed_at"]).withColumnRenamed("changed_at", "valid_from")
    rows = titles.select("movie_id", "release_year", "title", F.lit(None).cast("timestamp").alias("valid_from")).unionByName(changes)
    order = Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("valid_from"))
    return rows.select("movie_id", F.row_number().over(order).alias("version"), "release_year", "title", "valid_from",
                       F.lead("valid_from").over(order).alias("valid_to"))


def replace_changed(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after a batch of ``changes``: the latest change per movie replaces the stored
    row, whatever change that came from, and movies not yet in the table are added."""
    latest = latest_changes(changes)
    return current.join(latest.select(KEY), KEY, "left_anti").unionByName(latest)


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after streamed ``changes``, which may arrive in any order: for every key the row
    with the latest changed_at wins (rows never changed count as oldest; on a tie the stored
    row stays), and movies not yet in the table are added."""
    tagged = current.select(*TABLE_SCHEMA.names, F.lit(0).alias("_src")).unionByName(
        latest_changes(changes).select(*TABLE_SCHEMA.names, F.lit(1).alias("_src"))
    )
    rank = F.struct(
        F.col("changed_at").isNotNull().alias("known"),
        F.coalesce(F.col("changed_at"), F.lit(dt.datetime(1970, 1, 1))).alias("at"),
        (-F.col("_src")).alias("stored_first"),
    )
    winner = F.max_by(F.struct(*[c for c in TABLE_SCHEMA.names if c != KEY]), rank)
    return tagged.groupBy(KEY).agg(winner.alias("w")).select(KEY, "w.*")


def upsert_changes(table: KeyedTable, changes: DataFrame, batch_id: int | None = None,
                   as_delta: bool = False, compact_every: int = 20, stream: str | None = None) -> bool:
    """Apply a batch of changes atomically. A batch job's changes win over those of earlier
    batches; a ``stream``'s may arrive in any order, so there the latest changed_at wins.

    By default the batch writes a new full snapshot. With ``as_delta``, for streams, it writes
    only its latest change per movie, and every ``compact_every`` deltas are folded into a fresh
    snapshot, so a small batch costs O(batch) rather than O(table). A batch id of the same
    stream already in the commit log is skipped, so replaying a batch after a restart applies it
    once. Returns whether anything was written."""
    if batch_id is not None and table.has_batch(batch_id, stream):
        return False
    if not as_delta:
        merge = replace_changed if stream is None else merge_changes
        table.commit(merge(table.read(), changes), batch_id, stream=stream)
        return True
    table.commit(latest_changes(changes), batch_id, kind=DELTA, stream=stream)
    if table.deltas_since_snapshot() >= compact_every:
        table.commit(table.read())
    return True
