"""Table layouts for keyed and clustered copies.

A keyed store is hash-partitioned on its key and sorted by it inside each
file, so a lookup of one key reads few row groups.  The clustered copy is
partitioned by a category column and the months of a date, and ordered by that
date, so a category-and-date-range query prunes folders and row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators.clean import keep_latest


def upsert_by_key(target: DataFrame | None, rows: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Merge ``rows`` into ``target``: per key the row latest by ``order``
    replaces all others whole.  Idempotent and independent of arrival order,
    so a repeated or re-ordered load gives the same state."""
    merged = rows if target is None else target.unionByName(rows.select(*target.columns))
    return keep_latest(merged, keys, order)


def version_history(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """Every state that a key of an upserted store went through.

    The rows of a key follow each other by ``order``, whose first column is the time; of
    rows with the same time the last counts.  A row whose ``values`` equal the ones
    before (null equal to null) starts no new version.  Adds ``version`` (1, 2, ... per key),
    ``valid_from`` and ``valid_to``, null for the current one.  One shuffle and one sort by key and time
    serve all steps; a task holds only neighbouring rows, whatever a key's history.
    """
    time = order[0]
    by_time = Window.partitionBy(*keys).orderBy(*order)
    state = F.struct(*values)
    last = rows.withColumn("_next", F.lead(time).over(by_time)).where(~F.col("_next").eqNullSafe(F.col(time)))
    changed = last.withColumn("_before", F.lag(state).over(by_time)).where(~F.col("_before").eqNullSafe(state))
    return changed.select(*keys, F.row_number().over(by_time).alias("version"), *values,
                          F.col(time).alias("valid_from"), F.lead(time).over(by_time).alias("valid_to"))


def state_at(history: DataFrame, time) -> DataFrame:
    """The rows of a ``version_history`` that were current at ``time``."""
    return history.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))


def write_keyed(df: DataFrame, path: str, keys: Sequence[str], files: int | None = None,
                mode: str = "errorifexists") -> str:
    """Write a copy hash-partitioned on ``keys`` and sorted by them."""
    parts = df.repartition(files, *keys) if files else df.repartition(*keys)
    parts.sortWithinPartitions(*keys).write.mode(mode).parquet(path)
    return path


def write_clustered(df: DataFrame, path: str, partition: str, sort: Sequence[str],
                    mode: str = "errorifexists") -> str:
    """Write a copy with a folder for each value of ``partition`` and, inside, for each month of
    the first ``sort`` column, a date.  Rows are range-ordered by ``sort``."""
    month = f"{sort[0]}_month"
    (df.withColumn(month, F.trunc(sort[0], "month")).repartitionByRange(partition, *sort)
     .sortWithinPartitions(partition, *sort).write.mode(mode).partitionBy(partition, month).parquet(path))
    return path


def read_clustered(spark: SparkSession, path: str, partition: str, value, date: str, start, end) -> DataFrame:
    """Rows of one folder of a clustered copy with ``date`` from ``start`` to ``end``.  The scan lists
    only the months in between."""
    month, (first, last) = F.col(f"{date}_month"), (F.lit(day).cast("date") for day in (start, end))
    rows = spark.read.parquet(path).where((F.col(partition) == F.lit(value)) & F.col(date).between(first, last)
                                          & month.between(F.trunc(first, "month"), F.trunc(last, "month")))
    return rows.drop(month)
