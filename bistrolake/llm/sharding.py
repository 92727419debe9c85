"""Proportional stratified sharding that preserves the corpus's source distribution in every shard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from bistrolake.errors import InvalidInputError
from bistrolake.llm.documents import document_key, lookup_documents, flatten_row_struct
from bistrolake.llm.ordering import range_bucket, with_running_offsets, uniform
from bistrolake.settings import SEED
from bistrolake.storage.scratch import materialize


def assign_shards(docs: DataFrame, num_shards: int, seed: int = SEED) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    Rows within each ``source`` are ordered by a seeded hash of ``doc_id``, and row i of n gets the fractional rank
    (i + phase) / n. All rows are then ordered by that rank and split into equal ranges. Any contiguous range, and so
    every shard and shard prefix, preserves the overall source proportions. The phase is randomised per source to
    prevent many small sources from clustering at the same rank.

    Both ranks use prefix sums over range buckets, so no task sorts an entire source. All columns of ``docs`` are
    carried through the shuffles, so drop the text first, as ``write_shards`` does.

    A null ``source`` or ``doc_id`` is treated as a regular value. Duplicate rows each get a slot. With fewer rows than
    shards, some shards are empty. The result is independent of input order and partitioning.
    """
    if num_shards < 1:
        raise InvalidInputError("there must be at least one shard")
    rows = materialize(
        docs.select(struct("source").alias("stratum"), struct("*").alias("row"))
    )
    sort_key = uniform(lit(seed), "row.doc_id")
    shuffled = with_running_offsets(
        rows, range_bucket(rows, sort_key), [sort_key, xxhash64(to_json("row"))], lit(1)
    )
    fractional_rank = (col("offset") + uniform(lit(seed), "stratum")) / col("total")
    ranked = materialize(
        shuffled.select(
            "row", fractional_rank.alias("fraction"), lit(0).alias("stratum")
        )
    )
    interleaved = with_running_offsets(
        ranked,
        range_bucket(ranked, col("fraction")),
        ["fraction", "row.source"],
        lit(1),
    )
    sharded = interleaved.withColumn("shard", expr(f"offset * {num_shards} DIV total"))
    slot = expr(f"offset - (shard * total + {num_shards - 1}) DIV {num_shards}")
    return flatten_row_struct(sharded, shard=col("shard").cast("int"), slot=slot)


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = SEED) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned into ``shard=<n>/``.

    Reading a shard's files in name order yields its rows in slot order. Large shards are written by multiple tasks.
    Rows with the same id and text are written as copies of a single row.
    """
    assignments = assign_shards(
        docs.select("doc_id", "source", document_key()), num_shards, seed
    )
    sharded_docs = flatten_row_struct(
        lookup_documents(assignments, docs),
        source=col("source"),
        shard=col("shard"),
        slot=col("slot"),
    )
    sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
