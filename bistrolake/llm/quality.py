"""Document quality filtering based on the proportion of content versus boilerplate.

A conditional random field (CRF) labels each line as content or boilerplate using the line's features and the labels of
its neighbours. A document is kept if enough of its words are in content lines and it is neither too short nor too
repetitive.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    bool_and,
    broadcast,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from bistrolake.llm.batches import (
    TokenizedTexts,
    to_list_array,
    iter_chunk_slices,
    concat_ranges,
    splitmix64,
    use_small_batches,
)
from bistrolake.llm.documents import WORD, with_struct_fields
from bistrolake.llm.line_crf import LineModel
from bistrolake.settings import SEED
from bistrolake.storage.scratch import materialize

SYMBOL = r"[#*$%&|<>]"
# Lines with at least this many words count as paragraphs, not headers or footers. Also caps the length feature.
PARAGRAPH_WORDS = 30
# A training pass takes as many steps as the longest chain, so longer examples are split into multiple chains.
CHAIN_LINES = 128

# Line features and their weights before training. Positive weights favour content.
PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_words": 1.0,
    "ends_sentence": 1.5,
    "short_at_edge": -0.5,
    "seen_before": -3.0,
    "capitals_share": -6.0,
    "symbol_share": -10.0,
    "wordless_share": -4.0,
    "stutter_share": -8.0,
    "repeat_share": -2.0,
}
PRIOR = LineModel(np.array(list(PRIOR_WEIGHTS.values())), np.eye(2))

_QUALITY_RESULT_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
    " base_failed: boolean, kept: boolean, content_share: double, content_lines: array<boolean>>"
)


class QualityThresholds(NamedTuple):
    """Thresholds on a document's word count, percentage of repeated words and fraction of words in content lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


class LineBatch:
    """The flattened lines of a batch of texts, with the statistics used by the quality rules and the model.

    Only lines that contain a word (the ``worded`` mask) are labelled; ``counts`` holds the number of them per text.
    """

    def __init__(self, texts: pa.Array):
        split_texts = pc.split_pattern(texts.fill_null(""), "\n")
        lines = split_texts.flatten()
        self.per_text = split_texts.value_lengths().to_numpy()
        self.owner = np.repeat(np.arange(len(texts)), self.per_text)
        self.words = TokenizedTexts(lines)
        self.worded = self.words.counts > 0
        self.counts = self.by_text(self.worded)
        self.seen_before = self.worded.copy()
        line_keys = (
            self.owner * len(lines) + lines.dictionary_encode().indices.to_numpy()
        )
        self.seen_before[np.unique(line_keys, return_index=True)[1]] = False
        self.symbols = self.of_words(pc.count_substring_regex, SYMBOL)
        self.repeat_words = self.by_line(self._in_repeated_windows())

    def of_words(self, func, *args) -> np.ndarray:
        """Apply an Arrow string function to every word, evaluating it once per distinct word."""
        return func(self.words.vocabulary, *args).to_numpy(zero_copy_only=False)[
            self.words.ids
        ]

    def by_line(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(word_values)][self.words.bounds])

    def by_text(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, line_values, len(self.per_text)).astype(np.int64)

    def _in_repeated_windows(self, width: int = 3) -> np.ndarray:
        """Return a mask of words covered by an n-gram of ``width`` words that occurs more than once in its text."""
        text_indices = self.owner[self.words.owner]
        starts = np.flatnonzero(text_indices[width - 1 :] == text_indices[: 1 - width])
        ngram_hashes = self.words.fingerprints(starts, width) ^ splitmix64(
            text_indices[starts].astype(np.uint64)
        )
        order = np.argsort(ngram_hashes)
        duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
        is_repeated = np.zeros(len(text_indices), bool)
        is_repeated[
            starts[order[np.r_[duplicate_indices, duplicate_indices + 1]], None]
            + np.arange(width)
        ] = True
        return is_repeated

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line that contains a word, with columns in ``PRIOR_WEIGHTS`` order."""
        word_counts = self.words.counts[self.worded]
        position = concat_ranges(self.counts)
        is_first_or_last = (position == 0) | (
            position == np.repeat(self.counts - 1, self.counts)
        )
        last_words = self.words.vocabulary.take(
            self.words.ids[self.words.bounds[1:][self.worded] - 1]
        )
        repeats_previous = (np.diff(self.words.ids, prepend=-1) == 0) & (
            np.diff(self.words.owner, prepend=-1) == 0
        )

        def mean_per_line(word_values: np.ndarray) -> np.ndarray:
            return self.by_line(word_values)[self.worded] / word_counts

        columns = {
            "bias": np.ones(len(word_counts)),
            "log_words": np.log(np.minimum(word_counts, PARAGRAPH_WORDS)),
            "ends_sentence": pc.match_substring_regex(
                last_words, r"""[.?!。…]["'”»)]?$"""
            ).to_numpy(False),
            "short_at_edge": is_first_or_last & (word_counts < PARAGRAPH_WORDS),
            "seen_before": self.seen_before[self.worded],
            "capitals_share": mean_per_line(self.of_words(pc.utf8_is_upper)),
            "symbol_share": mean_per_line(self.symbols > 0),
            "wordless_share": mean_per_line(
                ~self.of_words(pc.match_substring_regex, r"\pL")
            ),
            "stutter_share": mean_per_line(repeats_previous),
            "repeat_share": self.repeat_words[self.worded] / word_counts,
        }
        return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])


def weak_line_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    min_doc_freq: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Build examples for ``fit_line_model`` from a seeded sample of up to ``max_documents`` with a ``quality`` label.

    All lines of a bad document (quality 0) are labelled boilerplate. In a good document, lines found in at least
    ``min_doc_freq`` distinct sampled texts are boilerplate, unless they make up half or more of the document, which
    indicates a near duplicate rather than a template.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality") > 0)
    )
    sample = (
        doc_labels.toDF("doc_id", "good")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = materialize(
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(bool_and("good").alias("good"))
        .withColumn("example", xxhash64("text"))
    )
    lines = texts.select(
        "example", posexplode(split("text", "\n")).alias("position", "line")
    )
    lines = lines.select(
        "example",
        "position",
        length("line").alias("chars"),
        xxhash64("line").alias("line"),
    )
    common_lines = (
        lines.groupBy("line")
        .agg(count_distinct("example").alias("texts"))
        .filter(col("texts") >= min_doc_freq)
    )
    template_stats = (
        lines.join(common_lines, "line")
        .groupBy("example")
        .agg(collect_list("position").alias("positions"), F.sum("chars").alias("chars"))
    )
    template_positions = when(
        2 * col("chars") < length("text"), col("positions")
    ).otherwise(array())
    content_flags = transform(
        split("text", "\n"), lambda _, i: col("good") & ~array_contains("template", i)
    )
    with_templates = texts.join(template_stats, "example", "left").withColumn(
        "template", template_positions
    )
    return with_templates.select("text", content_flags.alias("content_lines"))


def _iter_training_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            lines = LineBatch(batch["text"][row_slice])
            chunk = batch[row_slice]
            features = lines.features()
            yield pa.record_batch(
                {
                    "example": chunk["example"].take(lines.owner[lines.worded]),
                    "position": concat_ranges(lines.counts),
                    "content": chunk["content_lines"]
                    .flatten()
                    .filter(lines.worded)
                    .fill_null(False),
                    "features": to_list_array(
                        features.ravel(), np.full(len(features), features.shape[1])
                    ),
                }
            )


def fit_line_model(
    examples: DataFrame, max_lines: int = 100_000, penalty: float = 1.0
) -> LineModel:
    """Fit the CRF on at most ``max_lines`` lines of ``examples``, which has ``text`` and ``content_lines`` columns.

    Training starts from ``PRIOR`` and is regularised towards it by ``penalty``; with no examples, the prior is returned.
    Rows whose label count differs from their line count are ignored.
    """
    valid_examples = examples.filter(
        col("text").rlike(WORD) & (size("content_lines") == size(split("text", "\n")))
    )
    lines = (
        valid_examples.select(
            xxhash64("text", "content_lines").alias("example"), "text", "content_lines"
        )
        .distinct()
        .mapInArrow(
            _iter_training_batches,
            "example long, position long, content boolean, features array<double>",
        )
        .orderBy("example", "position")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        pc.list_flatten(lines["features"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    )
    chain_lengths = np.diff(
        np.flatnonzero(lines["position"].to_numpy() % CHAIN_LINES == 0),
        append=len(lines),
    )
    return PRIOR.fitted(features, chain_lengths, lines["content"].to_numpy(), penalty)


def _evaluate_texts(
    model: LineModel, thresholds: QualityThresholds, texts: pa.Array
) -> pa.StructArray:
    lines = LineBatch(texts)
    is_content = np.zeros(len(lines.owner), bool)
    is_content[lines.worded] = model.viterbi(lines.features(), lines.counts)
    n_words = lines.by_text(lines.words.counts)
    n_repeat_words = lines.by_text(lines.repeat_words)
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    content_share = lines.by_text(lines.words.counts * is_content) / np.maximum(
        n_words, 1
    )
    result_columns = {
        "n_words": n_words,
        "word_chars": lines.by_text(lines.by_line(lines.of_words(pc.utf8_length))),
        "n_symbols": lines.by_text(lines.by_line(lines.symbols)),
        "n_dup_lines": lines.by_text(lines.seen_before),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= thresholds.min_content_share),
        "content_share": content_share,
        "content_lines": to_list_array(is_content, lines.per_text),
    }
    return pa.record_batch(result_columns).to_struct_array()


def evaluate_quality(
    docs: DataFrame,
    model: LineModel = PRIOR,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, line labels and the ``kept`` flag to every row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that duplicate an
    earlier line) and ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` marks texts that are too short or
    repetitive. ``content_lines`` flags each content line, and ``content_share`` is the fraction of words in those lines.

    Each text is evaluated in full and independently, without a shuffle, so ids and duplicate rows have no effect. A null
    or empty text counts as one line with no words, has a share of 0 and is not kept. Lines without words are never content.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf(_QUALITY_RESULT_SCHEMA)
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _evaluate_texts(model, thresholds, texts[row_slice])
                for row_slice in iter_chunk_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and evaluate every text twice.
    return with_struct_fields(docs, evaluate_batch.asNondeterministic()("text"))
