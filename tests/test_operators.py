"""Test the generic operators against brute-force reference implementations on skewed data."""

import math
import random
import re
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from bistrolake.errors import DataCheckError, InvalidInputError
from bistrolake.operators import association, ordered, quantiles, splits, tfidf
from bistrolake.operators.baskets import frequent_pairs
from bistrolake.operators.imputation import Imputer, normalise_spelling_variants
from bistrolake.operators.outliers import OutlierRule
from bistrolake.operators.series import LookbackFeature, Series, with_ewma
from bistrolake.operators.skew import MAX_GROUP_ROWS, split_hot_groups
from bistrolake.plans.daily import ticket_statistics
from bistrolake.plans.weather import clean_weather, climatology
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(7)
    group_sizes = {"hot": 300, None: 40, "pair": 2, "single": 1}
    keys = [key for key, size in group_sizes.items() for _ in range(size)]
    return [
        (row_id, key, rng.randrange(-40, 160) / 4) for row_id, key in enumerate(keys)
    ]


def values_by_key(rows: list[tuple]) -> dict:
    return {
        key: [row[2] for row in rows if row[1] == key]
        for key in {row[1] for row in rows}
    }


def test_split_hot_groups_isolates_only_groups_above_row_limit(spark, skewed):
    df = make_df("id int, key string, value double", skewed)
    assert split_hot_groups(df, ["key"])[1] is None
    spark.conf.set(MAX_GROUP_ROWS, "39")
    try:
        regular_df, hot_df = split_hot_groups(df, ["key"])
    finally:
        spark.conf.unset(MAX_GROUP_ROWS)
    assert (regular_df.count(), hot_df.count()) == (3, 340)


@pytest.mark.parametrize("weighted", [False, True])
def test_exact_quantiles(skewed, either_route, weighted):
    df = make_df(
        "id int, key string, value double",
        [*skewed, (999, "hot", None), (998, "empty", None)],
    )
    levels = {"low": 0.0, "quartile": 0.25, "median": 0.5, "tail": 0.999, "high": 1.0}
    input_df, weight_col = (
        (quantiles.value_counts(df, ["key"], "value"), "weight")
        if weighted
        else (df, None)
    )
    actual = {
        row[0]: row[1:]
        for row in quantiles.exact_quantiles(
            input_df, ["key"], "value", levels, weight_col
        ).collect()
    }
    assert actual == {
        key: pytest.approx(tuple(np.quantile(values, list(levels.values()))))
        for key, values in values_by_key(skewed).items()
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(skewed, either_route, keys):
    df = make_df("id int, key string, value double", skewed)
    result_df = ordered.running_totals(
        df, keys, [desc("value"), "id"], {"place": lit(1), "sold": col("value")}
    )
    reference = pd.DataFrame(skewed, columns=["id", "key", "value"]).sort_values(
        ["value", "id"], ascending=[False, True]
    )
    groups = reference.groupby(
        reference.key.fillna("") if keys else reference.id * 0
    ).value
    expected = zip(
        reference.id, groups.cumcount() + 1, groups.cumsum(), groups.transform("sum")
    )
    assert collect_sorted(result_df, "id", "place", "sold", "sold_total") == sorted(
        expected
    )


def test_ticket_statistics(skewed, either_route):
    tickets = [
        (f"T{row_id % 50}", key or "other", value) for row_id, key, value in skewed
    ]
    result_df = ticket_statistics(
        make_df("document_id string, key string, document_total double", tickets),
        ["key"],
    )
    expected = [
        (
            key,
            sum(values),
            len({ticket[0] for ticket in tickets if ticket[1] == key}),
            np.median(values),
        )
        for key, values in values_by_key(tickets).items()
    ]
    assert collect_sorted(
        result_df, "key", "revenue", "ticket_count", "ticket_median"
    ) == sorted(expected)


def test_climatology_wraps_year_boundary_and_falls_back_to_overall_mean():
    rows = [
        (1, date(2024, 12, 31), 2.0),
        (1, date(2024, 12, 31), 2.0),
        (1, date(2026, 1, 8), 4.0),
    ]
    result_df = climatology(
        clean_weather(make_df("weather_days", [*rows, (1, date(2025, 7, 1), 30.0)]))
    )
    by_day = {
        row.day_of_year: (row.sample_days, row.sample_years, row.temperature_max)
        for row in result_df.collect()
    }
    assert len(by_day) == 366
    assert [by_day[day] for day in (1, 366, 365, 100)] == [
        (2, 2, 3.0),
        (2, 2, 3.0),
        (1, 1, 2.0),
        (3, 3, 12.0),
    ]


def test_forward_fill_crosses_empty_blocks_but_not_groups():
    labels = {("a", 3): "first", ("a", 17): "second", ("b", 9): "own"}
    rows = [
        (key, position, labels.get((key, position)))
        for key in "ab"
        for position in range(20)
    ]
    result_df = ordered.forward_fill(
        make_df("key string, place int, label string", rows),
        ["key"],
        "place",
        "label",
        4,
    )
    expected = [None] * 3 + ["first"] * 14 + ["second"] * 3 + [None] * 9 + ["own"] * 11
    assert [
        row[2] for row in collect_sorted(result_df, "key", "place", "label")
    ] == expected


def test_lookback_features_match_pandas_when_naive_ewma_weights_would_overflow():
    values = pd.Series(np.random.default_rng(1).normal(50, 20, 1500)).mask(
        lambda series: series.index % 11 == 4
    )
    rows = [
        (1, position, None if math.isnan(value) else value)
        for position, value in values.items()
    ]
    features = {
        kind: LookbackFeature("value", kind, 14)
        for kind in ("lag", "mean", "std", "sum")
    }
    series = Series(["key"], ["place"], horizon=2)
    features_df = series.with_memory(
        make_df("key int, place int, value double", rows), features
    )
    actual = (
        with_ewma(features_df, ["key"], "place", "value", 3, "ewma")
        .toPandas()
        .sort_values("place")
    )
    rolling = values.shift(2).rolling(14, min_periods=4)
    expected = [
        values.shift(15),
        rolling.mean(),
        rolling.std(),
        rolling.sum(),
        values.shift(1).ewm(span=3).mean(),
    ]
    np.testing.assert_allclose(
        actual[[*features, "ewma"]].to_numpy(), np.column_stack(expected), rtol=1e-9
    )


def test_rolling_sum_keeps_precision_after_large_value_leaves_window():
    df = make_df(
        "key int, place int, value double",
        [(1, i, 0.01 if i else 1e19) for i in range(5)],
    )
    features_df = Series(["key"], ["place"]).with_memory(
        df, {"sum": LookbackFeature("value", "sum", 3)}
    )
    assert [row[1] for row in collect_sorted(features_df, "place", "sum")] == [
        None,
        None,
        1e19,
        1e19,
        pytest.approx(0.03),
    ]


def test_series_rejects_zero_horizon():
    with pytest.raises(InvalidInputError):
        Series(["key"], ["day"], horizon=0)


def test_histogram_edges_and_constant_groups():
    df = make_df(
        "key string, value bigint",
        [("a", 0), ("a", 9), ("a", 10), ("a", 30), ("flat", 5), ("flat", 5)],
    )
    counts = collect_sorted(
        quantiles.histogram(df, ["key"], "value", 3), "key", "bin_no", "row_count"
    )
    assert [row[2] for row in counts] == [2, 1, 1, 2, 0, 0]


def test_outlier_detection_requires_both_rules_and_skips_zero_inflated_measures(
    either_route,
):
    samples = {
        "skewed": [*range(10, 40), 900],
        "rain": [0] * 20 + [1, 2, 90],
        "flat": [5] * 9,
        "tiny": [1, 999],
    }
    df = make_df(
        "key string, value double",
        [(key, float(value)) for key in samples for value in samples[key]],
    )
    rule = OutlierRule(df, ["key"], "value")
    audit = collect_sorted(rule.audit(), "key", "rule_used", "outlier_count")
    assert audit == [("flat", "z", 0), ("rain", "skipped", 0), ("skewed", "mad", 1)]
    marked_rows = collect_sorted(rule.mark(df, set_null=True))
    assert len(marked_rows) == sum(map(len, samples.values()))
    assert [row for row in marked_rows if row[2] or row[1] is None] == [
        ("skewed", None, True)
    ]


def test_imputation(either_route):
    observed = [2] * 60 + [4] * 30 + list(range(5, 15))
    rows = [
        (row_id, 1, value) for row_id, value in enumerate(observed + [None] * 2000)
    ] + [(9000, 2, None)]
    bookings_df = make_df("id int, venue int, people int", rows)
    imputer = Imputer(bookings_df, ["venue"], "people")
    sampled_df = imputer.by_draw(bookings_df, "draw", "id", seed=1)
    imputed_df = imputer.by_mode(
        imputer.by_median(imputer.by_mean(sampled_df, "mean"), "median"), "mode"
    )
    imputed_rows = collect_sorted(imputed_df, "id", "draw", "mean", "median", "mode")
    assert [row[1:] for row in imputed_rows[:100]] == [
        (value,) * 4 for value in observed
    ]
    assert {row[2:] for row in imputed_rows[100:-1]} == {(np.mean(observed), 2.0, 2)}
    assert imputed_rows[-1] == (9000, None, None, None, None)
    sample_counts = Counter(row[1] for row in imputed_rows[100:-1])
    assert set(sample_counts) == set(observed)
    assert (sample_counts[2] / 2000, sample_counts[4] / 2000) == pytest.approx(
        (0.6, 0.3), abs=0.04
    )
    reordered_df = imputer.by_draw(
        make_df("id int, venue int, people int", rows[::-1]), "draw", "id", seed=1
    )
    assert collect_sorted(reordered_df, "id", "draw") == [
        row[:2] for row in imputed_rows
    ]


def test_spelling_normalisation_is_per_group_and_accent_sensitive():
    spellings = [
        (1, "app-movil"),
        (1, "appmovil"),
        (1, "appmovil"),
        (1, "appmóvil"),
        (1, None),
        (2, "App Movil"),
    ]
    result_df = normalise_spelling_variants(
        make_df("venue int, origin string", spellings), ["venue"], "origin"
    )
    assert Counter(collect_sorted(result_df)) == Counter(
        [(1, "appmovil", True), *((*row, False) for row in spellings[1:])]
    )


def test_cramers_v_applies_yates_correction_only_to_2x2_tables():
    cell_counts = {
        ("x", "a", True): 30,
        ("x", "b", False): 10,
        ("y", "b", True): 10,
        ("y", "c", False): 30,
    }
    rows = [
        (*cell, "same", 1.0)
        for cell, count in cell_counts.items()
        for _ in range(count)
    ]
    df = make_df(
        "two string, three string, label boolean, one string, flat double", rows
    )
    result_df = association.cramers_v(df, ["two", "three", "one"], ["flat"], "label")
    expected = {
        "two": pytest.approx(4 * 9.5**2 / 20),
        "three": pytest.approx(60),
        "one": None,
        "flat": None,
    }
    assert dict(collect_sorted(result_df, "variable_name", "chi_square")) == expected


def test_rank_correlation_averages_tied_ranks(skewed):
    reference = pd.DataFrame(
        [(1, row_id // 7, value) for row_id, _, value in skewed],
        columns=["key", "x", "y"],
    )
    points_df = make_df("key int, x int, y double", reference.to_dict("records"))
    result_df = association.rank_correlation(points_df, ["key"], "x", "y")
    assert result_df.first().spearman == pytest.approx(
        reference.x.rank().corr(reference.y.rank())
    )


def test_expanding_folds_train_on_all_earlier_rows():
    folds_df = splits.expanding_folds(
        make_df("place int", [(n,) for n in range(12)]), "place", lit(10), lit(3), 2
    )
    expected = [(1, i, i >= 4) for i in range(7)] + [(2, i, i >= 7) for i in range(10)]
    assert collect_sorted(folds_df, "fold", "place", "is_test") == expected
    splits.require_train_before_test(folds_df, ["fold"], "place")
    with pytest.raises(DataCheckError):
        splits.require_train_before_test(folds_df, [], "place")


def test_stratified_folds_preserve_class_proportions(either_route):
    df = make_df(
        "id int, label boolean", [(row_id, row_id < 10) for row_id in range(110)]
    )
    class_counts = Counter(
        collect_sorted(
            splits.stratified_folds(df, "label", "id", 5, seed=1), "fold", "label"
        )
    )
    assert class_counts == {
        (fold, label): 2 if label else 20
        for fold in range(1, 6)
        for label in (True, False)
    }


def test_frequent_pairs_match_brute_force_counts():
    rng = random.Random(2)
    baskets = [
        rng.choices("abcdefghijklmnop", range(16, 0, -1), k=rng.randrange(6))
        for _ in range(60)
    ]
    baskets += [["a", "b", f"rare{i}"] for i in range(30)]
    baskets_df = make_df(
        "venue int, id int, items array<string>",
        [(1, *row) for row in enumerate(baskets)],
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    non_empty_count = sum(map(bool, baskets))
    expected = [
        (*pair, count, count / non_empty_count)
        for pair, count in pair_counts.items()
        if count >= 2
    ]
    result_df = frequent_pairs(baskets_df, ["venue"], "id", "items", 2)
    assert collect_sorted(
        result_df, "item_a", "item_b", "pair_baskets", "support"
    ) == sorted(expected)


def test_pruned_search_on_saved_index_matches_brute_force_scoring(lake, monkeypatch):
    monkeypatch.setattr(tfidf, "POSTINGS_PER_PART", 7)
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]

    def generate_sentence() -> str:
        words = rng.choices(
            vocabulary, [1 / (n + 1) for n in range(60)], k=rng.randrange(30)
        )
        return " ".join(["de", "la", *words])

    documents = (
        [generate_sentence() for _ in range(80)] + ["de la w7 w9"] * 40 + ["", None]
    )
    queries = [generate_sentence() for _ in range(25)] + [
        "w7 w9",
        "de",
        "nada conocido",
        None,
    ]

    def count_terms(text: str | None) -> Counter:
        tokens = re.findall(r"\w\w+", text or "")
        return Counter(tokens + [" ".join(pair) for pair in zip(tokens, tokens[1:])])

    doc_freq = Counter(term for text in documents for term in count_terms(text))

    def vectorise(text: str | None) -> dict[str, float]:
        term_freq = {
            term: count for term, count in count_terms(text).items() if doc_freq[term]
        }
        weights = {
            term: n * (math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1)
            for term, n in term_freq.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = []
    for query_id, query_vector in enumerate(map(vectorise, queries)):
        scores = [
            sum(
                weight * query_vector.get(term, 0)
                for term, weight in vectorise(text).items()
            )
            for text in documents
        ]
        hits = sorted(
            (-round(score, 9), doc_id)
            for doc_id, score in enumerate(scores)
            if score >= 0.05
        )[:4]
        expected += [
            (query_id, rank, doc_id, pytest.approx(-score))
            for rank, (score, doc_id) in enumerate(hits, 1)
        ]
    corpus_df = make_df("doc int, text string", enumerate(documents))
    queries_df = make_df("q int, text string", enumerate(queries))
    tfidf.TfidfIndex.build(corpus_df, [], "doc", "text").save(lake, "index")
    search = tfidf.TopKSearch(
        tfidf.TfidfIndex.load(lake, "index"), queries_df, "q", "text", 4, 0.05
    )
    assert collect_sorted(search.hits()) == expected
    assert search.candidates().count() < len(documents) * len(queries) / 3
