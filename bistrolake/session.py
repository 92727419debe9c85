"""Spark session defaults and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Spark ML keeps every row in memory as objects while fitting trees: about 700 bytes per row for a 100-tree forest.
TRAINING_ROWS_PER_CORE = 500_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by a high-volume venue, even if this adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed daily and review data is small but compute-heavy; by default AQE would coalesce it into very few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The JVM does not JIT-compile methods above this size, which wide feature tables would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries hold state for every document and change; RocksDB keeps that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every column expression dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; the jobs also run on any other session."""
    builder = SparkSession.builder.appName("bistrolake").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_fit_parallelism(
    spark: SparkSession, num_rows: int, max_parallelism: int = 8
) -> int:
    """Return how many models can be fitted concurrently on ``num_rows`` rows each without evicting cached rows."""
    return max(
        1,
        min(
            max_parallelism,
            spark.sparkContext.defaultParallelism
            * TRAINING_ROWS_PER_CORE
            // max(num_rows, 1),
        ),
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
