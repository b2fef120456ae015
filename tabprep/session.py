"""Session construction and shared scratch space.

Jobs that write intermediate tables (staging folders, SQL tables, stream
checkpoints) put them below the session's ``spark.checkpoint.dir`` so that on a
cluster they land on shared storage.  A machine-local temporary folder is only
used when the session runs in local mode and no checkpoint folder is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tabprep",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Every job is written against UTC; AQE is left on so that shuffle
    partition counts, broadcast conversion and skewed joins are decided from
    runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session is local, a fresh temporary folder is
    made and registered; on a cluster an unset folder is an error, because
    executor-local folders are not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="tabprep-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/tabprep-work/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


@contextmanager
def working_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new scratch folder for tables that nothing needs after the block, which removes it."""
    path = scratch_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to the new folder ``path`` and read from there, so that later steps do
    not compute them again."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by registering the root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20,
                           minimum: int = 8) -> int:
    """A shuffle partition count that keeps each reduce task near
    ``target_bytes`` of input; AQE coalesces small partitions at run time,
    so erring high is cheap while erring low spills."""
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))
