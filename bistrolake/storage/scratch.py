"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and gives the planner accurate size
statistics, so Spark broadcasts it only if it is below the session's broadcast threshold.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bistrolake.errors import InvalidInputError
from bistrolake.storage import files

# Cap the row group size: each is read by a single task, and could otherwise hold millions of well-compressed rows.
ROW_GROUP_ROWS = 100_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_THRESHOLD_CONFS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)
# Skip the _SUCCESS marker: nothing reads it, and on a local disk Hadoop spawns two processes to write it.
_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": ROW_GROUP_ROWS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_written_paths: list[str] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise InvalidInputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bistrolake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    return f"{get_checkpoint_dir(spark)}/bistrolake/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so downstream steps can reuse it without recomputation."""
    path = new_scratch_path(df.sparkSession, "scratch")
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    _written_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy DataFrame and ask Spark to delete its shuffle files right after the write.

    The files would otherwise stay on the executors' disks until a later garbage collection.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, original_value)


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins for the session.

    Spark estimates a table's size from its compressed files, but builds the broadcast uncompressed on the driver.
    Runs of ids and near-duplicate texts are many times larger once decompressed.
    """
    original_confs = {
        key: spark.conf.get(key, None) for key in BROADCAST_THRESHOLD_CONFS
    }
    for key in original_confs:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key, value in original_confs.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scratch_cleanup(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this process wrote during the block. Consume them before exiting."""
    initial_count = len(_written_paths)
    try:
        yield
    finally:
        while len(_written_paths) > initial_count:
            file_system, path = files.resolve_hadoop_path(spark, _written_paths.pop())
            file_system.delete(path, True)
