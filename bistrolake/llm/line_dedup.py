"""Cross-document line deduplication for boilerplate such as navigation, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    translate,
    unhex,
    when,
)

from bistrolake.llm.documents import (
    WHITE_SPACE,
    join_document_results,
    document_key,
    take_elements,
    text_or_empty,
)
from bistrolake.operators.skew import look_up
from bistrolake.storage.scratch import materialize


def _lower_ascii(text: Column) -> Column:
    # ``lower`` is several times faster but also lowercases accented letters, so use it only for pure ASCII text.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``document``, ``position`` and a 128-bit ``line_hash`` per line of at least ``min_chars`` code points."""
    lines = docs.select(document_key(), "text").select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    line_hash = unhex(md5(_lower_ascii(stripped))).alias("line_hash")
    return lines.filter(length(stripped) >= min_chars).select(
        "document", "position", line_hash
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents, keeping them only in the smallest ``doc_id``.

    Lines are compared after trimming whitespace and lowercasing A-Z. Lines shorter than ``min_chars`` are always kept.
    Returns every row with its remaining lines as ``text``, plus ``n_lines`` (the original count) and ``n_dropped``.

    Only hashes and positions are aggregated and joined. A hot key, such as a line in a third of all documents, is
    partially aggregated in each task, and Spark can split its skewed join. Texts are shuffled once, to join them with
    the positions to drop.

    A null or empty text counts as one empty line and is unchanged; a text with all lines dropped becomes empty. Rows
    sharing a ``doc_id`` count as one document, and all are returned. Rows with a null ``doc_id`` are not counted and
    pass through unchanged.
    """
    lines = materialize(hash_lines(docs, min_chars))
    doc_id = col("document.doc_id")
    shared_lines = (
        lines.groupBy("line_hash")
        .agg(count_distinct(doc_id).alias("documents"), F.min(doc_id).alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    duplicates = look_up(lines, shared_lines, ["line_hash"]).filter(
        doc_id != col("keeper")
    )
    drop_positions = duplicates.groupBy("document").agg(
        collect_set("position").alias("positions")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        all_lines = split(text_or_empty(), "\n")
        keep_idx = array_except(
            sequence(lit(0), size(all_lines) - 1), result["positions"]
        )
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                array_join(take_elements(all_lines, keep_idx), "\n")
            ),
            "n_lines": size(all_lines).cast("long"),
            "n_dropped": coalesce(array_size(result["positions"]), lit(0)).cast("long"),
        }

    return join_document_results(docs, drop_positions, build_output_columns)
