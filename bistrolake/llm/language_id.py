"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits. For each bit, a logistic regression on hashed byte n-grams separates the
positive languages from the negative ones. A text is assigned the codeword nearest to the classifier outputs under
loss-weighted decoding (Escalera, Pujol and Radeva, 2008), which tolerates a few misclassified bits.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from bistrolake.errors import InvalidInputError
from bistrolake.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    iter_chunk_slices,
    get_bytes_and_offsets,
    use_small_batches,
)
from bistrolake.llm.documents import with_struct_fields
from bistrolake.llm.fitting import minimise
from bistrolake.llm.ordering import uniform
from bistrolake.operators.ordered import top_k
from bistrolake.settings import SEED
from bistrolake.storage.scratch import materialize

UNDETERMINED = "und"
FEATURE_BITS = 13
LONGEST_GRAM = 4
# Model size grows with the number of languages, so reject label columns with more distinct values than this.
MAX_LANGUAGES = 512
TEXTS_PER_TASK = 1000
SAMPLE_LANES = 10
PENALTY = 0.01


class LanguageModel(NamedTuple):
    """An ECOC language classifier.

    ``code`` and ``reliability`` have shape (languages, bits), and ``weights`` has shape (features, bits).
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language probabilities that decrease with codeword distance.

        The distance is the logistic loss over the codeword's bits, each weighted by its classifier's reliability for
        that language.
        """
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        distances = sum(
            np.logaddexp(0, -sign * margins) @ (bit_weights * (self.code == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half their bits, so doubling the difference in distance gives the log-odds.
        scores = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return scores / scores.sum(axis=1, keepdims=True)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language, where any two rows differ in at least half their bits.

    Uses an exhaustive code (one bit per binary split) for up to six languages, and Hadamard matrix rows otherwise.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        return 1 - 2 * (np.arange(1, 1 << max(num_languages - 1, 1)) >> rows & 1)
    columns = np.arange(1, 1 << (num_languages - 1).bit_length())
    return 1 - 2 * (np.bitwise_count(rows & columns) & 1).astype(np.int64)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per lowercased text: the square roots of its hashed byte n-gram relative frequencies."""
    space = pa.scalar(" ", texts.type)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(texts.fill_null("")))
    )
    counts = np.zeros(len(texts) << FEATURE_BITS, np.float32)
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + LONGEST_GRAM - 1]
        rows = np.repeat(
            np.arange(len(texts)) << FEATURE_BITS,
            np.diff(np.clip(offsets - start, 0, len(chunk))),
        )
        ngrams = chunk.astype(np.uint32)
        for shift in range(1, LONGEST_GRAM):
            ngrams = ngrams[:-1] << 8 | chunk[shift:]
            buckets = (
                rows[shift:] + (ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS)
            )[:CHUNK_BYTES]
            counts += np.bincount(
                buckets[(rows[shift:] == rows[:-shift])[:CHUNK_BYTES]],
                minlength=len(counts),
            )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _feature_chunks(texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        extract_ngram_features(texts[rows])
        for rows in iter_chunk_slices(texts, max_rows=32, max_bytes=1 << 17)
    )


def _fit_partition(codewords: np.ndarray, examples: pa.Table) -> pa.Table:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("label", "lane", "rank")]
    )
    features = np.concatenate(list(_feature_chunks(examples["text"].combine_chunks())))
    targets = codewords[examples["label"].to_numpy()].astype(np.float32)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -targets * (features @ weights.astype(np.float32)))
        gradient = ((targets * np.expm1(-losses)).T @ features).T
        return (
            losses.sum(dtype=float) + PENALTY / 2 * np.vdot(weights, weights),
            gradient + PENALTY * weights,
        )

    weights = minimise(
        objective, np.zeros((features.shape[1], codewords.shape[1])), iterations=40
    )
    weights_by_bit = to_list_array(
        weights.T.ravel(), np.full(codewords.shape[1], len(weights))
    )
    return pa.table({"bit": np.arange(codewords.shape[1]), "weights": weights_by_bit})


def _evaluate_bits(model: LanguageModel, examples: pa.Table) -> pa.Table:
    margins = np.concatenate(
        [
            chunk @ model.weights
            for chunk in _feature_chunks(examples["text"].combine_chunks())
        ]
    )
    correct = margins * model.code[examples["label"].to_numpy()] > 0
    return pa.table(
        {
            "label": examples["label"],
            "right": to_list_array(
                correct.ravel(), np.full(len(correct), correct.shape[1])
            ),
        }
    )


def _as_matrix(entries: DataFrame, out: np.ndarray) -> np.ndarray:
    """Collect (row, column, value) entries into the model-sized matrix ``out``, modifying it in place."""
    rows, columns, values = (column.to_numpy() for column in entries.toArrow().columns)
    out[rows, columns] = values
    return out


def fit_language_model(
    labelled_df: DataFrame, texts_per_language: int = 1000, seed: int = SEED
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a seeded sample of up to ``texts_per_language`` distinct texts per label.

    The sample is partitioned across tasks that each fit all bits, and their weights are averaged. Rows with a null
    language or no letters are ignored; if no rows remain, the model has no languages.
    """
    valid_df = labelled_df.select("text", "lang").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise InvalidInputError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = sorted(counts)
    code = build_codewords(len(counts))
    model = LanguageModel(
        languages,
        code,
        np.zeros((1 << FEATURE_BITS, code.shape[1])),
        np.ones(code.shape),
    )
    if not languages:
        return model
    fractions = lit(
        [1.2 * texts_per_language / counts[language] for language in languages]
    )
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    rand = uniform(lit(seed), "text")
    candidates = (
        valid_df.filter(rand < get(fractions, label))
        .select("text", label.alias("label"))
        .distinct()
    )
    num_tasks = (
        sum(min(count, texts_per_language) for count in counts.values())
        // TEXTS_PER_TASK
        + 1
    )
    # Salt each language before applying its quota, so that no single task sorts all of its rows.
    num_salts = math.gcd(texts_per_language, SAMPLE_LANES)
    salted = candidates.withColumn("lane", pmod(xxhash64("text"), num_salts))
    sample = materialize(
        top_k(
            salted, ["label", "lane"], [rand], texts_per_language // num_salts, "rank"
        )
    )
    groups = sample.withColumn(
        "share", expr("rank + lane + label") % num_tasks
    ).groupBy("share")
    weights = groups.applyInArrow(
        lambda rows: _fit_partition(code, rows), "bit long, weights array<double>"
    )
    _as_matrix(
        weights.select("bit", posexplode("weights")).groupBy("pos", "bit").avg("col"),
        model.weights,
    )
    eval_df = groups.applyInArrow(
        lambda rows: _evaluate_bits(model, rows), "label int, right array<boolean>"
    )
    accuracy = expr("(count_if(col) + 1) / (count(*) + 2)")
    _as_matrix(
        eval_df.select("label", posexplode("right"))
        .groupBy("label", "pos")
        .agg(accuracy),
        model.reliability,
    )
    return model


def _predict(
    model: LanguageModel, min_margin: float, texts: pa.Array
) -> pa.StructArray:
    labels = np.array([*model.languages, UNDETERMINED])
    probs = np.zeros((len(texts), len(labels) + 1))
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    scorable = has_letter & bool(model.languages)
    if scorable.any():
        margins = [
            features @ model.weights
            for features in _feature_chunks(texts.filter(scorable))
        ]
        probs[scorable, : len(model.languages)] = model.decode(np.concatenate(margins))
    runner_up, score = np.sort(probs, axis=1)[:, -2:].T
    columns = [
        labels[np.where(scorable, probs.argmax(axis=1), -1)],
        score.round(6),
        score - runner_up < min_margin,
    ]
    return pa.StructArray.from_arrays(
        list(map(pa.array, columns)), ["lang_pred", "score", "ambiguous"]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (the top two scores differ by less than ``min_margin``).

    Each full text is classified independently, without a shuffle, so ids and duplicates have no effect. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    alphabetically by language.
    """
    use_small_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(LanguageModel(*broadcast_model.value), min_margin, texts)

    return with_struct_fields(docs, predict("text"))
