"""Test that article model rows stay partitioned by venue, so per-article sums are pre-aggregated before a shuffle."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from bistrolake.models import article_sales
from bistrolake.storage.scratch import shuffled_joins
from tests.support import make_df, collect_sorted

WEEKS = [
    (date(2026, 1, 5) + timedelta(weeks=n), date(2026, 1, 11) + timedelta(weeks=n))
    for n in range(10)
]
PERIOD_SCHEMA = "venue_id bigint, report_start date, report_end date"


@pytest.fixture
def panel_and_drivers(spark):
    """Yield a panel of two venues with three articles each, and drivers for all but the last week.

    Shuffle joins are forced to reproduce the plan used for large tables.
    """
    weeks = [(venue, *week, n) for venue in (1, 2) for n, week in enumerate(WEEKS)]
    columns = "period_index int, period_count int, article_code bigint, units_per_day double, is_suggested boolean"
    panel = make_df(
        f"{PERIOD_SCHEMA}, {columns}",
        [(*week, 10, article, 1.0, False) for week in weeks for article in range(3)],
    )
    drivers = make_df(
        f"{PERIOD_SCHEMA}, holiday_days int",
        [(*week, 10 * week[0] + n) for *week, n in weeks if n < 9],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with shuffled_joins(spark):
        yield panel, drivers
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_joins_period_drivers_and_keeps_each_venue_in_one_partition(panel_and_drivers):
    rows = (
        article_sales._split_train_test(*panel_and_drivers)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(
        (row.venue_id, row.period_index, row.holiday_days or 0) for row in rows
    ) == [
        (venue, n, 10 * venue + n if n < 9 else 0)
        for venue in (1, 2)
        for n in range(1, 10)
        for _ in range(3)
    ]
    assert len({(row.venue_id, row.task) for row in rows}) == 2


def test_training_rows_for_each_article_are_in_one_file(
    spark, panel_and_drivers, monkeypatch
):
    monkeypatch.setattr(
        article_sales, "_panel_and_drivers", lambda spark, data_dir: panel_and_drivers
    )
    _, model_df = article_sales.prepare_model_data(spark, "unread")
    assert (
        len(
            set(
                collect_sorted(
                    model_df.filter("NOT is_test"),
                    "venue_id",
                    "article_code",
                    "input_file_name()",
                )
            )
        )
        == 2 * 3
    )
