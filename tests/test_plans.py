"""Test the physical plan properties that most affect performance on large tables."""

import re

from bistrolake.plans import receipts, reviews, tickets
from bistrolake.sources.receipts import parse_receipts
from bistrolake.sources.tables import Tables


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


def test_receipts_are_parsed_once_without_shuffle(spark, small_dir, capsys):
    parsed_df = parse_receipts(Tables(spark, small_dir)["receipt_pdfs"])
    for df in (parsed_df, receipts.receipt_text_lines(spark, small_dir)):
        plan = get_query_plan(df, capsys)
        assert not extract_shuffle_keys(plan)
        assert plan.count("aggregate(placed") == 1


def test_reviews_are_deduplicated_before_shuffle_and_terms_use_equi_join(
    spark, small_dir, capsys
):
    plan = get_query_plan(
        reviews.explode_aspects(reviews.load_scored_reviews(Tables(spark, small_dir))),
        capsys,
    )
    assert set(extract_shuffle_keys(plan)) == {
        "venue_id, author, review_text",
        "review_id",
    }
    assert "row_number(), 1, Partial" in plan
    assert "review_terms.parquet" in plan and not re.search(
        "NestedLoop|Cartesian", plan
    )


def test_venue_filter_is_pushed_down_to_review_scans(spark, small_dir, capsys):
    plan = get_query_plan(
        reviews.review_entity_mentions(spark, small_dir, venues=[2]), capsys
    )
    assert plan.count("EqualTo(venue_id,2)") == plan.count("/reviews.parquet") > 0


def test_approx_distinct_documents_shuffles_only_sketches(spark, small_dir, capsys):
    plan = get_query_plan(tickets.approx_distinct_documents(spark, small_dir), capsys)
    assert not any("document_id" in keys for keys in extract_shuffle_keys(plan))
