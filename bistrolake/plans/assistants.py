"""Brand visibility and positioning of each venue in chat assistants' restaurant recommendations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    replace,
    size,
    struct,
)

from bistrolake.functions.numeric import share_where
from bistrolake.functions.text import typed_literal, fold
from bistrolake.operators.ordered import first_per_key
from bistrolake.operators.reshape import union_all
from bistrolake.operators.skew import look_up
from bistrolake.plans.review_insights import SCORE_EPSILON
from bistrolake.plans.reviews import explode_aspects, clean_reviews, with_aspects
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.assistants import (
    MAX_ATTEMPTS,
    CONCURRENCY,
    RETRYABLE_STATUS_CODES,
    Client,
    ask_assistants,
)
from bistrolake.sources.lexicon import Lexicon, mentions, text_probes
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

VENUE_PROVIDER = ["venue_id", "provider"]
QUESTION = ["venue_id", "prompt"]
TOWN = "{town}"
VOICE_WEIGHT, CALM_WEIGHT = 0.7, 0.3


def _is_mentioned(name_col: str) -> Column:
    return expr(f"({name_col} <> '' AND contains(folded_response, {name_col})) IS TRUE")


def annotate_answers(
    answers: DataFrame, review_aspects: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Add a brand mention flag, the ``attributes`` mentioned, and ``alerts`` for those reviewed negatively."""
    complaints = (
        review_aspects.filter("entity_type = 'attribute'")
        .groupBy(*VENUE_KEY, "entity_name")
        .agg(avg("aspect_score").alias("mean_score"))
        .filter(col("mean_score") < -SCORE_EPSILON)
        .groupBy(*VENUE_KEY)
        .agg(collect_list("entity_name").alias("complaints"))
    )
    alerts = "array_intersect(attributes, coalesce(complaints, array())) AS alerts"
    attributes = F.filter(
        mentions("folded_response"),
        lambda mention: mention["entity_type"] == "attribute",
    )["entity_name"]
    normalised = answers.withColumns(
        {"folded_response": fold("response_text"), "folded_brand": fold("brand")}
    )
    return (
        lexicon.with_entries(normalised, "answer_id", text_probes("folded_response"))
        .withColumns(
            {"names_brand": _is_mentioned("folded_brand"), "attributes": attributes}
        )
        .transform(look_up, complaints, VENUE_KEY, "left")
        .selectExpr(*answers.columns, "names_brand", "attributes", alerts)
    )


def _prompt() -> Column:
    return replace("template", lit(TOWN), "town").alias("prompt")


def get_logged_replies(questions: DataFrame) -> DataFrame:
    """Return the logged reply per question and provider, or null if none was received within ``MAX_ATTEMPTS``."""
    attempts = (
        f"slice(filter(calls, call -> call.provider = provider), 1, {MAX_ATTEMPTS})"
    )
    terminal_call = f"get(filter({attempts}, call -> NOT (call.http_status IN {RETRYABLE_STATUS_CODES} OR call.http_status >= 500)), 0)"
    return (
        questions.withColumn(
            "provider", explode(array_distinct(array_compact("providers")))
        )
        .withColumn("decisive", expr(terminal_call))
        .withColumn(
            "response_text",
            expr(
                "IF(decisive.http_status = 200, nullif(decisive.reply_text, ''), NULL)"
            ),
        )
        .select(*VENUE_PROVIDER, _prompt(), "question_id", "response_text")
    )


def build_question_set(
    questions: DataFrame, stored_answers: DataFrame, templates: Mapping[str, str]
) -> DataFrame:
    """Combine venue-specific templates, shared templates and previous prompts, deduplicated by venue and prompt."""
    template_rows = [
        {"template": template, "prompt_category": category}
        for template, category in templates.items()
    ]
    shared_questions = first_per_key(questions, VENUE_KEY, [desc("question_id")]).drop(
        "template", "prompt_category"
    )
    shared_questions = shared_questions.select(
        "*",
        inline(
            typed_literal(
                template_rows,
                "array<struct<template: string, prompt_category: string>>",
            )
        ),
    )
    prompts = union_all(
        [
            union_all([questions, shared_questions]).withColumn("prompt", _prompt()),
            stored_answers,
        ]
    )
    return first_per_key(
        prompts, QUESTION, [desc("question_id"), desc("answer_id"), "prompt_category"]
    )


@job
def assistant_answer_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clients: Mapping[str, Client] | None = None,
    templates: Mapping[str, str] | None = None,
    ask_again: bool = False,
    concurrency: int = CONCURRENCY,
) -> DataFrame:
    """Collect an answer to each of a venue's questions from each of its providers.

    Any venue with a row in ``assistant_questions`` is included. ``templates`` maps extra questions for all venues to
    their categories; ``{town}`` is a placeholder for the town. Providers are those listed or previously recorded for
    the venue, plus those in ``clients``. Stored non-simulated answers are reused unless ``ask_again`` is set. The rest
    are requested, ``concurrency`` at a time, falling back to an answer flagged as simulated on failure.
    """
    tables = Tables(
        spark, data_dir, optional=["assistant_questions", "assistant_answers"]
    )
    clients = clients or {}
    questions = tables["assistant_questions"]
    stored_answers = tables["assistant_answers"]
    metadata_cols = ["prompt_category", "brand", "competitors"]
    question_set = build_question_set(
        questions, stored_answers, templates or {}
    ).select(*QUESTION, *metadata_cols)
    history = union_all([stored_answers, get_logged_replies(questions)])
    providers = history.groupBy(*VENUE_KEY).agg(
        collect_set("provider").alias("providers")
    )
    all_providers = array_union(
        coalesce("providers", array()), typed_literal(list(clients), "array<string>")
    )
    reusable = history.filter(
        expr("simulated IS NOT TRUE AND response_text IS NOT NULL") & lit(not ask_again)
    )
    latest_response = max_by("response_text", struct("answer_id", "question_id")).alias(
        "response_text"
    )
    latest_answers = reusable.groupBy(*QUESTION, "provider").agg(latest_response)
    requests = materialize(
        look_up(question_set, providers, VENUE_KEY, "left")
        .withColumn("provider", explode(all_providers))
        .join(latest_answers, [*QUESTION, "provider"], "left")
        .select(*VENUE_PROVIDER, "prompt", *metadata_cols, "response_text")
    )
    reused = requests.filter("response_text IS NOT NULL").selectExpr(
        "*", "false AS simulated", "0 AS attempts"
    )
    unanswered = requests.filter("response_text IS NULL").drop("response_text")
    fetched = ask_assistants(unanswered, clients, concurrency=concurrency)
    answers = reused.unionByName(fetched, allowMissingColumns=True)
    return Lake(spark, output_dir).write("bronze/assistant_answers", answers)


@job
def assistant_share_of_voice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of each provider's answers that mention the venue and each of its competitors."""
    tracked_names = "array_distinct(array_compact(array_prepend(coalesce(competitors, array()), brand)))"
    share_of_voice = (
        Tables(spark, data_dir)["assistant_answers"]
        .withColumn("folded_response", fold("response_text"))
        .withColumn("tracked_name", explode(expr(tracked_names)))
        .withColumn("folded_name", fold("tracked_name"))
        .groupBy(*VENUE_PROVIDER, "tracked_name")
        .agg(
            expr("bool_or(tracked_name = brand) AS is_brand"),
            count("*").alias("answers"),
            count_if(_is_mentioned("folded_name")).alias("mentions"),
        )
        .withColumn("share_of_voice", expr("mentions / answers"))
    )
    return Lake(spark, output_dir).publish("share_of_voice", share_of_voice)


@job
def assistant_positioning_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score venues per provider, rewarding brand mentions and penalising mentions of negatively reviewed attributes."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, output_dir)
    lexicon = Lexicon(tables["review_terms"], ["attribute"])
    aspects = explode_aspects(with_aspects(clean_reviews(tables["reviews"]), lexicon))
    answers = lake.write(
        "gold/annotated_answers",
        annotate_answers(tables["assistant_answers"], aspects, lexicon),
    )
    attribute_counts = (
        answers.filter("names_brand")
        .select(*VENUE_PROVIDER, explode("attributes").alias("attribute"))
        .groupBy(*VENUE_PROVIDER, "attribute")
        .count()
    )
    top_attributes = first_per_key(
        attribute_counts, VENUE_PROVIDER, [desc("count"), "attribute"]
    )
    score = 100 * (
        VOICE_WEIGHT * col("share_of_voice") + CALM_WEIGHT * (1 - col("alert_rate"))
    )
    scorecard = (
        answers.groupBy(*VENUE_PROVIDER)
        .agg(
            count("*").alias("answers"),
            share_where(col("names_brand")).alias("share_of_voice"),
            share_where(size("alerts") > 0).alias("alert_rate"),
        )
        .withColumn("positioning_score", score)
        .join(
            top_attributes.selectExpr(*VENUE_PROVIDER, "attribute AS top_attribute"),
            VENUE_PROVIDER,
            "left",
        )
    )
    published, _ = run_in_parallel(
        spark,
        [
            lambda: lake.publish("positioning_scorecard", scorecard),
            lambda: lake.write("reports/brand_attributes", attribute_counts),
        ],
    )
    return published
