"""Test the tables and exports that jobs write, and jobs with approximate or sampled results."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from bistrolake.plans import audits, daily, reservations, tickets
from tests.support import write_input_tables, collect_sorted, run_sql


@pytest.mark.job("partner_file_intake")
def test_only_approved_partner_files_are_loaded(outcome):
    loaded_files = outcome.rows.query("outcome == 'loaded'")
    tables = [
        outcome.table(f"bronze/partner_{name}") for name in ("reservations", "invoices")
    ]
    assert sum(map(len, tables)) == loaded_files.data_rows.sum()
    assert {file_id for table in tables for file_id in table.file_id} <= set(
        loaded_files.file_id
    )
    assert tables[0].origin.isna().all() and set(
        json.loads(tables[0].extra_json.iloc[0])[0]
    ) == {"header", "field"}
    assert len(outcome.table("reports/partner_files_to_review")) == len(
        outcome.rows
    ) - len(loaded_files)


@pytest.mark.job("bronze_weather_blocks")
def test_weather_tables_have_one_column_per_measure(outcome):
    for block, readings in outcome.rows.groupby("block"):
        wide_table = outcome.table(f"bronze/{block}_weather")
        totals = readings.groupby("measure").reading.sum()
        assert wide_table[totals.index].sum().to_dict() == pytest.approx(
            totals.to_dict()
        )
    assert not set(outcome.table("errors/weather_files").file_id) & set(
        outcome.rows.file_id
    )


@pytest.mark.job("silver_receipts")
def test_receipt_reports(outcome):
    receipts = outcome.table("silver/receipts")
    assert (receipts.paid_by_card == (receipts.card > 0)).all()
    assert (
        len(outcome.table("reports/unbalanced_receipts"))
        == (~outcome.rows.is_balanced).sum()
    )
    duplicate_count = receipts.duplicated(["venue_id", "ticket_id"], keep=False).sum()
    assert (
        outcome.table("reports/repeated_receipt_numbers").row_count.sum()
        == duplicate_count
    )


def test_generic_cleaning_skips_missing_sources(spark, tmp_path, lake):
    bookings = [
        {
            "row_id": 1,
            "venue_id": 1,
            "reservation_date": date(2030, 1, 1),
            "origin": "web",
        }
    ]
    data_dir = write_input_tables(tmp_path, reservations=bookings)
    assert (
        reservations.silver_generic_reservations(
            spark, data_dir, lake.root, drop_columns=["referrer"]
        ).count()
        == 1
    )
    assert "referrer" not in lake.read("silver/generic_reservations").columns
    assert collect_sorted(lake.read("reports/skipped_sources")) == [("tickets",)]
    drop_suggested = dict(
        collect_sorted(
            lake.read("reports/reservation_null_shares"),
            "column_name",
            "drop_suggested",
        )
    )
    assert drop_suggested["group_name"] and not drop_suggested["origin"]


@pytest.mark.job("gold_daily_master")
def test_read_daily_master_filters_by_venue_and_date_range(outcome):
    start, end = date(2026, 2, 10), date(2026, 3, 5)
    expected = outcome.rows[
        (outcome.rows.venue_id == 2) & outcome.rows.service_date.between(start, end)
    ]
    actual = collect_sorted(
        daily.read_daily_master(outcome.lake, 2, start, end), "service_date"
    )
    assert [row[0] for row in actual] == sorted(expected.service_date)
    assert (
        len(outcome.table("reports/days_with_nulls"))
        == outcome.rows.isna().any(axis=1).sum()
    )


@pytest.mark.job("gold_article_panel")
def test_article_panel_reports(outcome):
    panel = outcome.table("gold/article_panel")
    assert panel.article_name.notna().all() and panel.department_name.notna().all()
    assert outcome.table("reports/panel_coverage").revenue_pct.between(0, 100).all()
    expected_zero_share = (
        (panel.units == 0).groupby([panel.venue_id, panel.article_code]).mean()
    )
    scales = outcome.table("reports/article_scales").set_index(
        ["venue_id", "article_code"]
    )
    assert scales.zero_share.to_dict() == pytest.approx(expected_zero_share.to_dict())


@pytest.mark.job("critical_unanswered_reviews")
def test_review_alert_export_preserves_multiline_text(outcome):
    exported = outcome.exported("critical_unanswered_reviews").dropna(
        subset="review_text"
    )
    expected = outcome.rows[outcome.rows.review_text.str.len() > 0]
    assert expected.review_text.str.contains("\n").any()
    assert dict(zip(exported.review_id, exported.review_text)) == dict(
        zip(expected.review_id, expected.review_text)
    )


def test_screened_values_report_sets_outliers_to_null(spark, small_dir, lake):
    audit = audits.robust_outlier_audit(
        spark, small_dir, lake.root, set_null=True
    ).toPandas()
    outlier_values = collect_sorted(
        lake.read("reports/screened_values").where("is_outlier"), "value"
    )
    assert outlier_values == [(None,)] * audit.outlier_count.sum() != []


def test_approx_distinct_documents_is_accurate_and_ignores_duplicates_and_order(
    spark, medium_dir, tmp_path
):
    estimates = {
        period: count
        for period, _, count in collect_sorted(
            tickets.approx_distinct_documents(spark, medium_dir)
        )
    }
    exact_sql = """SELECT coalesce(month, 'all'), count(DISTINCT (venue_id, document_id))
        FROM (SELECT *, strftime(ticket_date, '%Y-%m') AS month FROM tickets) GROUP BY ROLLUP (month)"""
    assert estimates == pytest.approx(
        dict(zip(*run_sql(exact_sql, medium_dir).to_pydict().values())), rel=0.05
    )
    tickets_df = spark.read.parquet(f"{medium_dir}/tickets.parquet")
    tickets_df.union(tickets_df).repartition(5).write.parquet(
        str(tmp_path / "tickets.parquet")
    )
    recomputed_df = tickets.approx_distinct_documents(spark, str(tmp_path))
    assert (
        dict(collect_sorted(recomputed_df, "period_name", "estimated_documents"))
        == estimates
    )
