"""Stream files from a landing directory and upsert the results into keyed tables.

Each run processes the files that arrived since the previous run and then stops, so the schedule determines data
freshness. The checkpoint tracks which files were read, and writes are versioned by batch id, so a batch replayed
after a restart is neither lost nor double-counted. No watermarks are used, because exports can arrive months late
and must still be included.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bistrolake.schemas import TABLE_SCHEMAS
from bistrolake.sources.tables import Tables
from bistrolake.storage.keyed_table import KeyedTable
from bistrolake.storage.lake import Lake

FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream. The glob pattern lets Spark accept either a single file or a directory."""
    parent_dir, _, basename = Tables(spark, data_dir).path(table_name).rpartition("/")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores late-arriving files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(f"{parent_dir}/{{{basename}}}")


def first_sightings(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first batch that contains it.

    Spark shuffles all duplicates of a row to the single task that holds its state. Deduplicating locally before the
    shuffle prevents a row delivered millions of times from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def process_pending_batches(
    changes: DataFrame,
    lake: Lake,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch`` with the updated rows and batch id of each pending micro-batch."""
    (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", lake.path(f"checkpoints/{checkpoint_name}"))
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
        .start()
        .awaitTermination()
    )


def upsert_stream(
    changes: DataFrame, lake: Lake, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into ``table_name`` and return the table."""
    table = KeyedTable(lake.spark, lake.path(table_name), keys, changes.schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # This batch was already written before a restart. It must still run so that Spark commits its state.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(batch, batch_id)

    process_pending_batches(changes, lake, table_name, upsert_batch)
    return table.read()
