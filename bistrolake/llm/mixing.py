"""Weighted mixing of sources into fixed-length token blocks, where each token is a word.

Each source's documents are concatenated in a seeded random order and split into blocks. Every slot of every output
shard samples a source, so a shard's source counts are multinomial. The n-th slot assigned to a source is mapped through
a pseudorandom permutation of its blocks, reshuffled each epoch, and the resulting block index is the join key. Planning
uses only DataFrame operations on sizes and offsets; texts are not moved until ``build_mixed_documents`` or
``build_mixed_blocks`` needs them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bistrolake.errors import InvalidInputError
from bistrolake.functions.arrays import let, permute
from bistrolake.llm.documents import (
    document_key,
    extract_word_ranges,
    lookup_documents,
    take_elements,
    flatten_row_struct,
    text_or_empty,
    word_count,
    words,
)
from bistrolake.llm.ordering import range_bucket, with_running_offsets, uniform
from bistrolake.operators.ordered import number_rows, running_totals
from bistrolake.settings import SEED
from bistrolake.storage.scratch import materialize

# Number of bins used to turn the range join between random draws and sources into an equi-join.
TICKET_CELLS = 4096


class Mix(NamedTuple):
    """A mixing plan that maps source documents to output blocks.

    ``sources`` has source, source_size, weight and target. ``stream`` has one row per input row, with its size and its
    offset within its source. ``segments`` has one row per document span in an output block: shard, slot, epoch,
    document, offset (as in ``stream``), and the start and exclusive end as word offsets in the document.
    """

    sources: DataFrame
    stream: DataFrame
    segments: DataFrame


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("stratum")


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "number"
    )
    return sources.select(
        "source",
        get(lit(list(weights)), (col("number") - 1) % len(weights)).alias("weight"),
    )


def with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target``, each source's share of the token budget in proportion to ``weight``.

    The budget is ``total_share`` times the total ``source_size``. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed by weight until no source exceeds its cap.

    This is water-filling, which has a closed form. Sources reach their caps in order of size / weight. If the first few
    are capped, the rest get remaining budget / remaining weight per unit of weight; the true level is the maximum.
    """
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    totals = running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source"],
        {"caps": cap, "weights": weight},
    )
    candidate_level = (budget - col("caps") + cap) / (
        col("weights_total") - col("weights") + weight
    )
    level = totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, weight * level))


def _with_quotas(sources: DataFrame, block_size: int) -> DataFrame:
    """Return the contributing sources with their token target (``wanted``), available ``blocks`` and slot ``quota``."""
    return (
        sources.withColumn("wanted", floor(col("target") + 1e-6))
        .filter("wanted > 0")
        .withColumn("blocks", ceil(col("source_size") / block_size))
        .withColumn(
            "quota",
            expr(
                f"wanted DIV source_size * blocks + ceil(wanted % source_size / {block_size})"
            ),
        )
        .select("stratum", "source_size", "wanted", "blocks", "quota")
    )


def sample_slots(quotas: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """Assign each output ``position`` a source (``stratum``) and a slot index within that source (``draw``).

    Slots are sampled independently with probability proportional to ``quota``. A source's draws are numbered by summing
    its multinomial counts over the preceding shards. Draws beyond a source's quota are reassigned to sources that are
    under quota, so every source gets exactly its quota and every shard but the last is full.
    """
    ranges = materialize(
        running_totals(
            quotas.select("stratum", "quota"), [], ["stratum"], {"last": col("quota")}
        )
    )
    num_slots = ranges.agg(F.max("last")).first()[0] or 0
    bin_width = num_slots // TICKET_CELLS + 1
    bins = ranges.withColumn(
        "cell",
        expr(
            f"explode(sequence((last - quota) DIV {bin_width}, last DIV {bin_width}))"
        ),
    )
    draws = materialize(
        quotas.sparkSession.range(num_slots)
        .select(
            col("id").alias("position"),
            floor(uniform(lit(seed), "id") * num_slots).alias("ticket"),
        )
        .withColumn("cell", expr(f"ticket DIV {bin_width}"))
        .join(bins, "cell")
        .filter("ticket >= last - quota AND ticket < last")
        .select("position", "stratum", "quota")
    )
    shard = expr(f"position DIV {blocks_per_shard}")
    numbered = materialize(
        with_running_offsets(draws, shard, ["position"], lit(1)).withColumnRenamed(
            "offset", "draw"
        )
    )
    shortfall = (
        ranges.join(draws.groupBy("stratum").count(), "stratum", "left")
        .fillna({"count": 0})
        .filter("count < quota")
        .select("stratum", expr("explode(sequence(count, quota - 1)) AS draw"))
    )
    excess_slots = number_rows(
        numbered.filter("draw >= quota").select("position"),
        [],
        ["position"],
        "turn",
        "long",
    )
    reassigned = excess_slots.join(
        number_rows(shortfall, [], ["draw", "stratum"], "turn", "long"), "turn"
    ).drop("turn")
    return (
        numbered.filter("draw < quota")
        .select(*reassigned.columns)
        .unionByName(reassigned)
    )


def _select_blocks(
    slots: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Select the ``block`` for each slot and its token range [``low``, ``high``) within the source."""
    full_blocks = expr(f"source_size DIV {block_size}")
    permuted_block = permute(col("turn"), full_blocks, col("shuffle_key"))
    remaining_tokens = expr(
        f"least(source_size, wanted - epoch * source_size) - turn * {block_size}"
    )
    return (
        slots.join(quotas, "stratum")
        .withColumns({"epoch": expr("draw DIV blocks"), "turn": expr("draw % blocks")})
        .withColumn("shuffle_key", xxhash64(lit(seed), "stratum", "epoch"))
        .withColumn(
            "block",
            when(col("turn") < full_blocks, permuted_block).otherwise(col("turn")),
        )
        .withColumn("low", col("block") * block_size)
        .withColumn("high", col("low") + least(lit(block_size), remaining_tokens))
        .select("position", "epoch", "stratum", "block", "low", "high")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_size: int = 1024,
    blocks_per_shard: int = 8192,
    seed: int = SEED,
) -> Mix:
    """Plan a mix of ``total_share`` times the corpus size, according to ``weights`` (columns source and weight).

    Each source meets its target to within one token and repeats tokens only after all have been used. Blocks have
    ``block_size`` tokens, except that the last block of a source's epoch may be shorter. The result is deterministic
    regardless of input partitioning.

    Null is a valid value for both source and ``doc_id``. Sources without a positive weight and null or empty texts
    contribute no tokens. Long texts span multiple blocks. Duplicate rows count as separate documents.
    """
    if min(block_size, blocks_per_shard) < 1 or min(total_share, max_epochs) < 0:
        raise InvalidInputError(
            "blocks and shards must have a positive size, and shares cannot be negative"
        )
    sizes = materialize(
        docs.select(
            document_key(),
            _source_join_key(),
            word_count(text_or_empty()).alias("size"),
        )
    )
    sort_key = uniform(lit(seed), "document")
    stream = materialize(
        with_running_offsets(
            sizes, range_bucket(sizes, sort_key), [sort_key, "document"], col("size")
        )
    )
    weighted_sources = materialize(
        sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_join_key()).agg(F.max("weight").alias("weight")),
            "stratum",
            "left",
        )
        .withColumns(
            {"source": col("stratum.source"), "weight": greatest("weight", lit(0.0))}
        )
    )
    sources = with_targets(weighted_sources, total_share, max_epochs)
    quotas = _with_quotas(sources, block_size)
    blocks = materialize(
        _select_blocks(
            sample_slots(quotas, blocks_per_shard, seed), quotas, block_size, seed
        )
    )
    spanned_blocks = expr(
        f"explode(sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size}))"
    )
    segments = (
        stream.filter("size > 0")
        .withColumn("block", spanned_blocks)
        .join(blocks, ["stratum", "block"])
        .filter("offset < high")
        .selectExpr(
            f"position DIV {blocks_per_shard} AS shard",
            f"position % {blocks_per_shard} AS slot",
            "epoch",
            "stratum",
            "document",
            "offset",
            "greatest(low - offset, 0) AS start",
            "least(high - offset, size) AS end",
        )
    )
    return Mix(sources, stream.drop("total"), segments)


def document_usage(mix: Mix) -> DataFrame:
    """Return doc_id, size, source_size, target, ``taken`` (tokens used in the mix) and source for each input row."""
    join_keys = ["stratum", "document", "offset"]
    token_counts = mix.segments.groupBy(*join_keys).agg(
        F.sum(col("end") - col("start")).alias("taken")
    )
    usage = mix.stream.join(token_counts, join_keys, "left").join(
        mix.sources, "stratum"
    )
    return usage.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def build_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return one row per sampled document and ``epoch``, containing the words selected in that epoch.

    A document selected in full keeps its original text.
    """
    doc_epochs = mix.segments.groupBy("stratum", "document", "offset", "epoch").agg(
        sort_array(collect_list(struct("start", "end"))).alias("ranges"),
        F.sum(col("end") - col("start")).alias("taken"),
    )
    is_complete = col("taken") == col("size")
    text = col("row.text")
    return flatten_row_struct(
        lookup_documents(
            doc_epochs.join(mix.stream, ["stratum", "document", "offset"]), docs
        ),
        text=when(is_complete, text).otherwise(
            extract_word_ranges(text, col("ranges"))
        ),
        source=col("stratum.source"),
        epoch=col("epoch"),
    )


def build_mixed_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return one row per output block, with its shard, slot, source and ``tokens``."""
    span_struct = struct("shard", "slot", "stratum.source", "offset", "start", "end")
    doc_spans = mix.segments.groupBy("document", "offset").agg(
        collect_list(span_struct).alias("stretches")
    )

    def slice_tokens(tokens: Column) -> Column:
        return transform(
            "stretches",
            lambda span: span.withField(
                "tokens",
                take_elements(tokens, sequence(span["start"], span["end"] - 1)),
            ),
        )

    spans = lookup_documents(doc_spans, docs.select("doc_id", "text")).select(
        inline(let(words(col("row.text")), slice_tokens))
    )
    sorted_spans = sort_array(collect_list(struct("offset", "tokens")))
    return spans.groupBy("shard", "slot", "source").agg(
        flatten(sorted_spans["tokens"]).alias("tokens")
    )
