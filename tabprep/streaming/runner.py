"""Running a stream to completion and reading its change log."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tabprep.operators.clean import keep_latest


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  files_per_batch: int = 1000) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, a bounded number of
    files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the
    checkpoint)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def log_sink(log_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each batch's rows to
    ``<log_path>/batch_id=<id>``; a replayed batch replaces its own folder."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
    return sink


def run_update_log(aggregated: DataFrame, log_path: str, checkpoint: str,
                   keys: Sequence[str] | None = None) -> None:
    """Run a streaming aggregation in update mode into a change log; with
    ``keys``, fold the log into a snapshot once the run has committed."""
    builder = aggregated.writeStream.outputMode("update").foreachBatch(log_sink(log_path))
    run_available(builder, checkpoint)
    if keys:
        compact_log(aggregated.sparkSession, log_path, keys)


def snapshot_root(log_path: str) -> str:
    """Snapshots of a change log live beside it, one folder per last folded
    batch: ``<log_path>.snapshots/upto=<batch id>``."""
    return f"{log_path.rstrip('/')}.snapshots"


def _folder_ids(df: DataFrame, name: str) -> list[int]:
    """The ``name=<n>`` folder values of a file-based DataFrame, taken from
    its file listing (no job runs)."""
    pattern = re.compile(rf"/{name}=(\d+)/")
    return sorted({int(m.group(1)) for f in df.inputFiles() if (m := pattern.search(f))})


def _newest_snapshot(spark: SparkSession, log_path: str) -> tuple[DataFrame | None, int]:
    root = snapshot_root(log_path)
    try:
        folded = _folder_ids(spark.read.parquet(root), "upto")
    except AnalysisException:
        return None, -1
    if not folded:
        return None, -1
    return spark.read.parquet(f"{root}/upto={folded[-1]}"), folded[-1]


def _latest_with_batch(spark: SparkSession, log_path: str, keys: Sequence[str]):
    """Each key's latest version with the batch id it came from, and the
    highest batch id in the log.  Only the newest snapshot and the batches
    after it are read: the ``batch_id`` filter prunes the older folders."""
    base, upto = _newest_snapshot(spark, log_path)
    log = spark.read.parquet(log_path)
    batches = _folder_ids(log, "batch_id")
    tail = log.where(F.col("batch_id") > upto).withColumn("batch_id", F.col("batch_id").cast("long"))
    rows = tail if base is None else tail.unionByName(base.withColumn("batch_id", F.col("batch_id").cast("long")))
    last = max([upto, *batches])
    return keep_latest(rows, keys, ["batch_id"]), upto, last


def compact_log(spark: SparkSession, log_path: str, keys: Sequence[str]) -> None:
    """Write the latest version of every key up to the last logged batch as
    a new snapshot, so readers and later compactions read that snapshot plus
    the batches after it instead of the whole history.  Folders already
    folded are left in place; they can be removed once a newer snapshot
    exists."""
    latest, upto, last = _latest_with_batch(spark, log_path, keys)
    if last <= upto:
        return
    latest.write.parquet(f"{snapshot_root(log_path)}/upto={last}")


def latest_versions(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest logged version of every key (highest batch id)."""
    latest, _, _ = _latest_with_batch(spark, log_path, keys)
    return latest.drop("batch_id")
