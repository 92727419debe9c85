"""Review analytics for managers: dishes, staff, complaints and alerts.

Window functions run after aggregating to one row per venue and dictionary entity, or per venue and month, so window
partitions stay small regardless of review volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    median,
    row_number,
    split,
    stddev_samp,
    struct,
    trunc,
    when,
)

from bistrolake.functions.dates import in_date_range
from bistrolake.functions.numeric import share_where, snap_to_zero
from bistrolake.functions.text import fold
from bistrolake.operators.ordered import number_rows, top_k
from bistrolake.operators.quantiles import exact_quantiles
from bistrolake.operators.reshape import crosstab
from bistrolake.operators.series import Series
from bistrolake.operators.skew import look_up
from bistrolake.plans.reviews import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    explode_aspects,
    clean_reviews,
    load_scored_reviews,
    sentiment_label,
)
from bistrolake.plans.workbooks import delivered_workbooks
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.tables import Tables, VenueIds
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

VENUE_DISH_KEY = ["venue_id", "dish"]
SCORE_EPSILON = 1e-8
MIN_DISH_MENTIONS = 3
# Attribute entities used to categorise dish complaints.
COMPLAINT_SUBJECTS = {"price": "Precio", "portion": "Ración/Tamaño"}
URGENT_MONTHS = 6
MIN_ALERT_MONTHS = 4
ALERT_Z_THRESHOLD = -1.5

_REVIEW_SCORE = "try_divide(aggregate(aspects.aspect_score, 0D, (total, score) -> total + score), size(aspects))"


def _mean_score(score: Column | str = "aspect_score") -> Column:
    return snap_to_zero(avg(score), SCORE_EPSILON)


def _get_aspects_by_type(
    reviews: DataFrame, entity_type: str, alias: str, *extra_columns: str
) -> DataFrame:
    return (
        explode_aspects(reviews, *extra_columns)
        .filter(col("entity_type") == entity_type)
        .withColumnRenamed("entity_name", alias)
    )


def assign_dish_quadrants(dish_aspects: DataFrame) -> DataFrame:
    """Assign each dish to a quadrant using the venue's median mention count and median score as thresholds."""
    venue_window = Window.partitionBy(*VENUE_KEY)
    is_popular = col("mentions") >= median("mentions").over(venue_window)
    is_well_rated = (
        col("mean_score") >= median("mean_score").over(venue_window) - SCORE_EPSILON
    )
    quadrant = (
        when(is_popular & is_well_rated, "Estrella")
        .when(is_popular, "Problema")
        .when(is_well_rated, "Oportunidad")
    )
    return (
        dish_aspects.groupBy(*VENUE_DISH_KEY)
        .agg(
            count("*").alias("mentions"),
            _mean_score().alias("mean_score"),
            share_where(col("aspect_label") == NEGATIVE).alias("negative_share"),
        )
        .filter(col("mentions") >= MIN_DISH_MENTIONS)
        .withColumn("quadrant", quadrant.otherwise("Bajo interés"))
    )


def with_menu_presence(dishes: DataFrame, menu: DataFrame) -> DataFrame:
    """Add ``on_menu``: whether any entry on the venue's menu contains two of the dish's keywords, or its only one.

    Keywords are words longer than three characters. POS systems abbreviate names, so exact matching would miss most
    dishes. The flag is null if the dish has no keywords or the venue has no menu.
    """
    keywords = F.filter(split(fold("dish"), " "), lambda word: length(word) > 3)
    keywords_by_venue = (
        dishes.withColumn("words", keywords)
        .filter("size(words) > 0")
        .groupBy(*VENUE_KEY)
        .agg(collect_list(struct("dish", "words")).alias("wanted"))
    )
    match_sql = (
        "size(filter(words, word -> contains(entry, word))) >= least(size(words), 2)"
    )
    menu_matches = (
        menu.select(*VENUE_KEY, fold("entry_name").alias("entry"))
        .distinct()
        .transform(look_up, keywords_by_venue, VENUE_KEY)
        .selectExpr(*VENUE_KEY, "entry", "inline(wanted)")
        .groupBy(*VENUE_DISH_KEY)
        .agg(expr(f"bool_or({match_sql}) AS on_menu"))
    )
    return dishes.join(menu_matches, VENUE_DISH_KEY, "left")


def detect_quality_alerts(
    review_scores: DataFrame, below_z: float = ALERT_Z_THRESHOLD
) -> DataFrame:
    """Average (venue_id, review_date, review_score) rows by month and z-score each venue's latest month against prior ones."""
    monthly_series = Series(VENUE_KEY, ["month_start"])
    baseline_window = monthly_series.window.rowsBetween(Window.unboundedPreceding, -1)
    verdict_sql = f"""CASE
        WHEN NOT is_last THEN NULL
        WHEN months < {MIN_ALERT_MONTHS} THEN 'too_short'
        WHEN deviation < 1e-9 THEN 'no_variability'
        WHEN z_score < {below_z} THEN 'alert'
        ELSE 'ok' END"""
    return (
        review_scores.groupBy(
            *VENUE_KEY, trunc("review_date", "month").alias("month_start")
        )
        .agg(
            count("review_score").alias("review_count"),
            _mean_score("review_score").alias("month_score"),
        )
        .filter("month_start IS NOT NULL AND review_count > 0")
        .withColumns(
            {
                "trailing_mean": snap_to_zero(
                    avg("month_score").over(monthly_series.window.rowsBetween(-2, 0)),
                    SCORE_EPSILON,
                ),
                "usual": avg("month_score").over(baseline_window),
                "deviation": stddev_samp("month_score").over(baseline_window),
                "months": monthly_series.length(),
                "is_last": monthly_series.position() == monthly_series.length() - 1,
            }
        )
        .withColumn("z_score", expr("try_divide(month_score - usual, deviation)"))
        .withColumn("verdict", expr(verdict_sql))
        .withColumn("z_score", expr("IF(verdict IN ('alert', 'ok'), z_score, NULL)"))
        .drop("usual", "deviation", "months", "is_last")
    )


@job
def review_label_agreement(
    spark: SparkSession, data_dir: str, venues: VenueIds = None
) -> DataFrame:
    """Build a confusion matrix of source labels against computed review-level sentiment."""
    reviews = load_scored_reviews(Tables(spark, data_dir, venues=venues)).select(
        col("sentiment").alias("source_label"),
        F.round(expr(_REVIEW_SCORE), 8).alias("score"),
    )
    labelled = reviews.withColumn(
        "computed_label", when(isnotnull("score"), sentiment_label(col("score")))
    )
    confusion_matrix = crosstab(
        labelled, ["source_label"], "computed_label", [POSITIVE, NEUTRAL, NEGATIVE]
    )
    return confusion_matrix.filter("source_label IS NOT NULL").withColumnRenamed(
        "row_count", "review_count"
    )


@job
def review_sentiment_mix(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    venues: VenueIds = None,
) -> DataFrame:
    """Compute review count and share, owner response rate and median spend per venue, platform and sentiment."""
    platform_key = [*VENUE_KEY, "platform"]
    sentiment_key = [*VENUE_KEY, "platform", "sentiment"]
    price_counts = materialize(
        clean_reviews(Tables(spark, data_dir, venues=venues)["reviews"])
        .filter(isnotnull("sentiment") & in_date_range("review_date", first, last))
        .groupBy(*sentiment_key, "price_mid")
        .agg(count("*").alias("reviews"), count_if("owner_responded").alias("answered"))
    )
    return (
        price_counts.groupBy(*sentiment_key)
        .agg(
            F.sum("reviews").alias("review_count"),
            expr("sum(answered) / sum(reviews) AS response_rate"),
        )
        .join(
            price_counts.groupBy(*platform_key).agg(
                F.sum("reviews").alias("platform_reviews")
            ),
            platform_key,
        )
        .join(
            exact_quantiles(
                price_counts,
                sentiment_key,
                "price_mid",
                {"median_price": 0.5},
                "reviews",
            ),
            sentiment_key,
            "left",
        )
        .withColumn("platform_share", expr("review_count / platform_reviews"))
        .select(
            *sentiment_key,
            "review_count",
            "platform_share",
            "response_rate",
            "median_price",
        )
    )


@job
def critical_unanswered_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank unanswered negative reviews within six months of each venue's latest review, oldest first."""
    needs_response = (col("sentiment") == NEGATIVE) & ~col("owner_responded")
    details = struct(
        "review_id", *VENUE_KEY, "platform", "author", "review_date", "review_text"
    )
    cleaned = clean_reviews(Tables(spark, data_dir)["reviews"])
    reviews = materialize(
        cleaned.select(
            *VENUE_KEY, "review_date", when(needs_response, details).alias("complaint")
        )
    )
    cutoffs = reviews.groupBy(*VENUE_KEY).agg(
        add_months(F.max("review_date"), -URGENT_MONTHS).alias("cutoff")
    )
    recent_complaints = look_up(
        reviews.filter("complaint IS NOT NULL"), cutoffs, VENUE_KEY
    ).filter("review_date >= cutoff")
    alerts = number_rows(
        recent_complaints.select("complaint.*"),
        VENUE_KEY,
        ["review_date", "review_id"],
        "urgency_rank",
    )
    return Lake(spark, output_dir).publish("critical_unanswered_reviews", alerts)


@job
def gold_dish_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each venue's dishes by mention count and sentiment, and flag whether they are still on the menu."""
    reviews = load_scored_reviews(Tables(spark, data_dir), ["dish"])
    dishes, menu = run_in_parallel(
        spark,
        [
            lambda: materialize(
                assign_dish_quadrants(_get_aspects_by_type(reviews, "dish", "dish"))
            ),
            lambda: delivered_workbooks(spark, data_dir)
            .catalogue()
            .filter("dataset = 'menu'"),
        ],
    )
    return Lake(spark, output_dir).publish(
        "dish_matrix", with_menu_presence(dishes, menu)
    )


@job
def gold_dish_complaints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count price and portion complaints per criticised dish, and compute the gain from clipping negative scores to zero."""
    subject_flags = {
        name: expr(
            f"exists(aspects, a -> a.entity_type = 'attribute' AND a.entity_name = '{attribute}')"
        )
        for name, attribute in COMPLAINT_SUBJECTS.items()
    }
    reviews = load_scored_reviews(Tables(spark, data_dir), ["dish", "attribute"])
    dish_aspects = _get_aspects_by_type(
        reviews.withColumns(subject_flags), "dish", "dish", *subject_flags
    )
    is_complaint = col("aspect_label") == NEGATIVE
    clipped_score = greatest("aspect_score", lit(0.0))
    complaints = (
        dish_aspects.groupBy(*VENUE_DISH_KEY)
        .agg(
            count("*").alias("mentions"),
            count_if(is_complaint).alias("complaints"),
            *[
                count_if(is_complaint & col(name)).alias(f"{name}_complaints")
                for name in subject_flags
            ],
            _mean_score().alias("mean_score"),
            _mean_score(clipped_score).alias("fixed_mean_score"),
            F.sum(clipped_score - col("aspect_score")).alias("gain"),
        )
        .withColumn(
            "menu_gain",
            col("gain") / F.sum("mentions").over(Window.partitionBy(*VENUE_KEY)),
        )
        .filter("complaints > 0")
        .selectExpr(
            *VENUE_DISH_KEY,
            "complaints",
            *[f"{name}_complaints" for name in subject_flags],
            *[
                f"{name}_complaints / complaints AS {name}_ratio"
                for name in subject_flags
            ],
            "mean_score",
            "fixed_mean_score",
            "menu_gain",
        )
    )
    return Lake(spark, output_dir).publish("dish_complaints", complaints)


@job
def gold_staff_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each venue's staff by mention count, with their mean sentiment score and share of positive mentions."""
    rank_window = Window.partitionBy(*VENUE_KEY).orderBy(
        desc("mentions"), "staff_member"
    )
    staff = (
        _get_aspects_by_type(
            load_scored_reviews(Tables(spark, data_dir), ["staff"]),
            "staff",
            "staff_member",
        )
        .groupBy(*VENUE_KEY, "staff_member")
        .agg(
            count("*").alias("mentions"),
            _mean_score().alias("mean_score"),
            share_where(col("aspect_label") == POSITIVE).alias("positive_share"),
        )
        .withColumn("mention_rank", row_number().over(rank_window))
    )
    return Lake(spark, output_dir).publish("staff_ranking", staff)


@job
def review_top_aspects(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    top: int = 5,
    venues: VenueIds = None,
) -> DataFrame:
    """Return each venue's most mentioned positive and negative aspects, optionally within an inclusive date range."""
    aspect_stats = (
        explode_aspects(load_scored_reviews(Tables(spark, data_dir, venues=venues)))
        .filter(
            (col("aspect_label") != NEUTRAL) & in_date_range("review_date", first, last)
        )
        .groupBy(*VENUE_KEY, "aspect_label", "entity_name")
        .agg(count("*").alias("mentions"), avg("aspect_score").alias("mean_score"))
    )
    ranked = top_k(
        aspect_stats,
        [*VENUE_KEY, "aspect_label"],
        [desc("mentions"), "entity_name"],
        top,
        "aspect_rank",
    )
    return ranked.select(
        *VENUE_KEY,
        "aspect_label",
        "aspect_rank",
        "entity_name",
        "mentions",
        "mean_score",
    )


@job
def review_quality_alert(
    spark: SparkSession,
    data_dir: str,
    below_z: float = ALERT_Z_THRESHOLD,
    venues: VenueIds = None,
) -> DataFrame:
    """Compute monthly review sentiment per venue, with an alert when the latest month's z-score is below ``below_z``."""
    reviews = load_scored_reviews(Tables(spark, data_dir, venues=venues))
    return detect_quality_alerts(
        reviews.selectExpr(
            *VENUE_KEY, "review_date", f"{_REVIEW_SCORE} AS review_score"
        ),
        below_z,
    )
