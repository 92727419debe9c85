"""Guest reviews: a cleaned table for both platforms, entity mentions, and aspect-based sentiment.

After a review is joined to its matching lexicon entries, all remaining computation is row-local.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    contains,
    count,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    trunc,
    try_divide,
    when,
)

from bistrolake import settings
from bistrolake.functions.arrays import let
from bistrolake.functions.parsing import (
    integer,
    iso_date,
    parse_price_band,
    parse_relative_date,
)
from bistrolake.functions.text import regexp_extract_or_null, fold, split_trimmed, strip
from bistrolake.operators.ordered import first_per_key
from bistrolake.operators.profiling import null_shares
from bistrolake.operators.skew import look_up
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.csv_files import parse_engagement_records
from bistrolake.sources.lexicon import (
    ENTITY_TYPES,
    Lexicon,
    clause_score,
    dish_probes,
    mentions,
    sentiment_words,
    text_probes,
    token_probes,
)
from bistrolake.sources.tables import Tables, VenueIds
from bistrolake.storage.lake import Lake

POSITIVE = "Positivo"
NEUTRAL = "Neutro"
NEGATIVE = "Negativo"
NEUTRAL_THRESHOLD = 0.1

CLAUSE_DELIMITER_PATTERN = r"(?U)[.;\n]|,\s*+(?:pero|aunque|sin embargo)"
# Matches a normalized author profile on the maps platform: "local guide · 171 resenas · 745 fotos".
AUTHOR_PROFILE_PATTERN = r"(local guide ?[·-] ?)?(\d+) ?resenas( ?[·-] ?(\d+) ?fotos)?"
# The engagement sample truncates review text, so the join key uses a prefix of this length.
TEXT_PREFIX_LENGTH = 30
# A clause matches an entity if it contains a name prefix of this length, since guests shorten long dish names.
NAME_PREFIX_LENGTH = 20
# An aspect score combines clause scores with a prior from the source's aspect lists, falling back to its overall label.
LEXICAL_WEIGHT, PRIOR_WEIGHT = 0.7, 0.3
LISTED_PRIOR, LABEL_PRIOR = 0.5, 0.3
SAMPLE_REVIEWS = 20

MENTION_KEY = ["review_id", "entity_type", "entity_name"]


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by venue, author and text, keeping the first loaded record."""
    trimmed = reviews.withColumn("author", strip("author"))
    return first_per_key(trimmed, [*VENUE_KEY, "author", "review_text"], ["review_id"])


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and parse their dates, price bands, dish lists and owner reply flags."""
    price_min, price_max = parse_price_band("folded_price")
    maps_date = parse_relative_date(
        "folded_date", settings.get_review_collection_date(reviews.sparkSession)
    )
    normalized_cols = {
        "folded_date": fold("date_text"),
        "folded_price": fold("price_range"),
    }
    return (
        deduplicate_reviews(reviews)
        .withColumns(normalized_cols)
        .withColumns(
            {
                "review_date": when(col("platform") == "maps", maps_date).otherwise(
                    iso_date("date_text")
                ),
                "price_min": price_min,
                "price_max": price_max,
                "dishes_raw": split_trimmed("dishes_mentioned", ","),
                "owner_responded": fold("owner_reply")
                .rlike(r"(?U)\bsi\b")
                .eqNullSafe(True),
            }
        )
        .withColumn("price_mid", expr("(price_min + price_max) / 2"))
        .drop(*normalized_cols)
    )


def with_author_profile(reviews: DataFrame, engagement: DataFrame) -> DataFrame:
    """Add parsed author profile columns, preferring values from the engagement sample for matching reviews."""
    is_maps = col("platform") == "maps"
    profile_cols = {
        "is_local_guide": is_maps
        & regexp_extract_or_null("profile", AUTHOR_PROFILE_PATTERN, 1).isNotNull(),
        "author_reviews": when(
            is_maps,
            integer(regexp_extract_or_null("profile", AUTHOR_PROFILE_PATTERN, 2)),
        ).otherwise(col("contributions")),
        "author_photos": when(
            is_maps,
            integer(regexp_extract_or_null("profile", AUTHOR_PROFILE_PATTERN, 4)),
        ),
    }
    key_cols = {
        "author_key": coalesce(fold("author"), lit("")),
        "text_key": coalesce(
            substring(fold("review_text"), 1, TEXT_PREFIX_LENGTH), lit("")
        ),
    }
    join_keys = [*VENUE_KEY, *key_cols]
    engagement_lookup = first_per_key(
        engagement.withColumns(key_cols), join_keys, ["file_id", "record_no"]
    )
    return (
        reviews.withColumns(key_cols | {"profile": fold("profile_detail")})
        .transform(
            look_up,
            engagement_lookup.select(
                *join_keys, struct(*profile_cols, "reactions").alias("sampled")
            ),
            join_keys,
            "left",
        )
        .select(
            *reviews.columns,
            *[
                coalesce(f"sampled.{name}", value).alias(name)
                for name, value in profile_cols.items()
            ],
            isnotnull("sampled").alias("is_enriched"),
            "sampled.reactions",
        )
    )


def sentiment_label(score: Column) -> Column:
    """Classify a sentiment score as positive, neutral or negative."""
    return (
        when(score > NEUTRAL_THRESHOLD, POSITIVE)
        .when(score < -NEUTRAL_THRESHOLD, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def _with_tokens(reviews: DataFrame) -> DataFrame:
    """Add a ``clauses`` array with the original text, normalized text and tokens of each clause."""

    def normalize_clause(text: Column) -> Column:
        return struct(text.alias("clause_text"), fold(text).alias("folded"))

    def tokenize_clause(clause: Column) -> Column:
        return clause.withField(
            "tokens", regexp_extract_all(clause["folded"], lit("[a-z]+"), 0)
        )

    clause_texts = split_trimmed("review_text", CLAUSE_DELIMITER_PATTERN)
    return reviews.withColumn(
        "clauses", transform(transform(clause_texts, normalize_clause), tokenize_clause)
    )


def _sentiment_probes() -> Column:
    return token_probes(flatten("clauses.tokens"))


def _entity_probes() -> Column:
    return concat(
        dish_probes(transform("dishes_raw", fold)), text_probes("folded_text")
    )


def _scored_clauses() -> Column:
    def score_clauses(words: Column) -> Column:
        return transform(
            "clauses",
            lambda clause: clause.withField(
                "score", clause_score(clause["tokens"], words)
            ),
        )

    return let(sentiment_words(), score_clauses)


def with_clauses(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``clauses`` array with a sentiment ``score`` for each clause."""
    matched = lexicon.with_entries(
        _with_tokens(reviews), "review_id", _sentiment_probes()
    )
    return matched.withColumn("clauses", _scored_clauses())


def with_mentions(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add an array of entity ``mentions`` to cleaned reviews."""
    normalized = reviews.withColumn("folded_text", fold("review_text"))
    return lexicon.with_entries(normalized, "review_id", _entity_probes()).withColumn(
        "mentions", mentions("folded_text")
    )


def with_aspects(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add an ``aspects`` array to cleaned reviews, containing each mention and its ``aspect_score``."""

    def array_mean(scores: Column) -> Column:
        return try_divide(
            aggregate(scores, lit(0.0), lambda acc, score: acc + score), size(scores)
        )

    def score_mention(mention: Column) -> Column:
        name = mention["name"]
        matching_clauses = F.filter(
            "clauses",
            lambda clause: clause["folded"].contains(
                substring(name, 1, NAME_PREFIX_LENGTH)
            ),
        )
        lexical_score = coalesce(
            array_mean(matching_clauses["score"]),
            array_mean(col("clauses.score")),
            lit(0.0),
        )
        prior = (
            when(contains("disliked", name), -LISTED_PRIOR)
            .when(contains("liked", name), LISTED_PRIOR)
            .when(col("sentiment") == POSITIVE, LABEL_PRIOR)
            .when(col("sentiment") == NEGATIVE, -LABEL_PRIOR)
            .otherwise(0.0)
        )
        score = F.round(LEXICAL_WEIGHT * lexical_score + PRIOR_WEIGHT * prior, 9)
        return mention.withField("aspect_score", score).dropFields("name")

    normalized_mentions = transform(
        mentions("folded_text"),
        lambda mention: mention.withField("name", fold(mention["entity_name"])),
    )
    tokenized = _with_tokens(reviews).withColumn("folded_text", fold("review_text"))
    return (
        lexicon.with_entries(
            tokenized, "review_id", _sentiment_probes(), _entity_probes()
        )
        .withColumn("clauses", _scored_clauses())
        .withColumns(
            {"liked": fold("positive_aspects"), "disliked": fold("negative_aspects")}
        )
        .select(
            *reviews.columns,
            transform(normalized_mentions, score_mention).alias("aspects"),
        )
    )


def explode_aspects(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``aspects`` into one row per aspect, with its sentiment label and the review's ``extra_cols``."""
    return (
        reviews.select(
            "review_id", *VENUE_KEY, "review_date", *extra_cols, inline_outer("aspects")
        )
        .filter("entity_type IS NOT NULL")
        .withColumn("aspect_label", sentiment_label(col("aspect_score")))
        .select(
            *MENTION_KEY,
            *VENUE_KEY,
            "review_date",
            "aspect_score",
            "aspect_label",
            *extra_cols,
        )
    )


def load_scored_reviews(
    tables: Tables, entity_types: Sequence[str] = ENTITY_TYPES
) -> DataFrame:
    """Load cleaned reviews with scored ``aspects`` for the given entity types."""
    return with_aspects(
        clean_reviews(tables["reviews"]), Lexicon(tables["review_terms"], entity_types)
    )


@job
def silver_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both platforms' reviews to Silver, along with a JSON sample and reports on nulls, duplicates and volume."""
    bronze = Tables(spark, data_dir)["reviews"]
    lake = Lake(spark, output_dir)
    silver = lake.write("silver/reviews", clean_reviews(bronze))
    bronze_counts = bronze.groupBy(*VENUE_KEY).agg(count("*").alias("collected"))
    silver_counts = silver.groupBy(*VENUE_KEY).agg(count("*").alias("kept"))
    month = trunc("review_date", "month").alias("month_start")
    reports = {
        "reports/review_null_shares": null_shares(silver),
        "reports/review_duplicates": bronze_counts.join(
            silver_counts, VENUE_KEY
        ).withColumn("removed", expr("collected - kept")),
        "reports/monthly_reviews": silver.groupBy(month, "platform").count(),
    }
    sample = silver.orderBy("review_id").limit(SAMPLE_REVIEWS)
    run_in_parallel(
        spark,
        [
            lambda: lake.write_all(reports),
            lambda: lake.export_json("review_sample", sample),
        ],
    )
    parsed_cols = [
        "review_date",
        "price_min",
        "price_max",
        "price_mid",
        "dishes_raw",
        "owner_responded",
    ]
    return silver.select("review_id", *VENUE_KEY, "platform", "author", *parsed_cols)


@job
def review_profile_enrichment(
    spark: SparkSession, data_dir: str, venues: VenueIds = None
) -> DataFrame:
    """Return each review's author profile, enriched from the engagement sample, which shares no ID with the reviews."""
    tables = Tables(spark, data_dir, venues=venues)
    profiles = with_author_profile(
        deduplicate_reviews(tables["reviews"]),
        parse_engagement_records(tables["text_files"]),
    )
    return profiles.select(
        "review_id",
        "is_local_guide",
        "author_reviews",
        "author_photos",
        "is_enriched",
        "reactions",
    )


@job
def review_entity_mentions(
    spark: SparkSession, data_dir: str, venues: VenueIds = None
) -> DataFrame:
    """Extract the dishes, staff members and attributes mentioned in each review, using their canonical names."""
    tables = Tables(spark, data_dir, venues=venues)
    return (
        with_mentions(clean_reviews(tables["reviews"]), Lexicon(tables["review_terms"]))
        .select("review_id", inline_outer("mentions"), *VENUE_KEY)
        .filter("entity_type IS NOT NULL")
    )


@job
def review_clause_sentiment(
    spark: SparkSession, data_dir: str, venues: VenueIds = None
) -> DataFrame:
    """Score sentiment per clause, so the positive and negative parts of a review are reported separately."""
    tables = Tables(spark, data_dir, venues=venues)
    return (
        with_clauses(
            deduplicate_reviews(tables["reviews"]), Lexicon(tables["review_terms"])
        )
        .select("review_id", posexplode_outer("clauses"))
        .filter("pos IS NOT NULL")
        .selectExpr("review_id", "pos + 1 AS clause_no", "col.clause_text", "col.score")
    )


@job
def silver_review_aspects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write aspect sentiment to Silver, with one row per review and mentioned entity."""
    return Lake(spark, output_dir).write(
        "silver/review_aspects",
        explode_aspects(load_scored_reviews(Tables(spark, data_dir))),
    )
