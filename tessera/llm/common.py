"""Helpers shared by the text operators: reading tables, word rules, stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a table (all when none are named)."""
    rows = spark.read.parquet(table_path(tables_dir, table))
    return rows.select(*columns) if columns else rows


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone.

    Plain ``lower`` is much faster and agrees on text that holds only ASCII.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` under the shared checkpoint folder and read them back.

    Later steps then start from files that outlive any executor, and expensive inputs that
    several steps use are computed once.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, name)
    MADE.append(path)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    table.stored_at = path
    return table


#: Folders that ``stored`` has made in this process and that are still there.
MADE: list[str] = []


def discard(spark: SparkSession, *tables: DataFrame | str) -> None:
    """Delete tables made by ``stored``, or their folders, once nothing that is still to be computed reads them."""
    for path in [t if isinstance(t, str) else t.stored_at for t in tables]:
        if path in MADE:
            MADE.remove(path)
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


#: Texts that go to Python at once.
BATCH = 1000


def short_batches(spark: SparkSession) -> None:
    """Let the session send at most BATCH rows to Python at once, from now on.

    A batch is held several times, by Spark and by Python, and texts can be long.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH:
        spark.conf.set(name, BATCH)


#: Tables with at most so many rows of a few numbers each are sent to every task.
SMALL = 500_000


def small(rows: DataFrame, most: int = SMALL) -> DataFrame:
    """``rows`` to be broadcast if there are at most ``most`` of them, for rows of a few numbers;
    larger tables are left to a shuffled join."""
    return F.broadcast(rows) if rows.count() <= most else rows


def in_fold(doc_id: Column, folds: int) -> Column:
    """True for the documents whose id falls in fold 0: the ones held out from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def numbered(rows: DataFrame, order: list[Column], into: str) -> DataFrame:
    """Number all rows from 0 in the given order, in the column ``into``.

    Rows are dealt by ranges of the order and sorted within them; a row's number is its place in
    its range after the rows of the ranges before. Only the ranges' sizes meet in one task.
    """
    place = F.monotonically_increasing_id()  # the range, then 33 bits for the place in it
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(into, place), "ranges")
    own = F.col(into).bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(F.shiftright(into, 33).alias("_range")).agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(sizes), F.shiftright(into, 33) == F.col("_range")).withColumn(
        into, F.col("_before") + own).drop("_range", "_before")
