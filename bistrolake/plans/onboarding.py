"""Bronze and Silver pipeline for newly onboarded restaurants' exports, supporting any subset of entities."""

from collections import defaultdict
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from bistrolake.operators.imputation import normalise_spelling_variants
from bistrolake.operators.profiling import orphan_keys
from bistrolake.operators.reshape import create_literal_df, union_all
from bistrolake.operators.skew import look_up
from bistrolake.plans.articles import is_invitation
from bistrolake.plans.tickets import flag_tickets_by_inferred_rules
from bistrolake.plans.tips import clean_tips
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.sources.partner_entities import Entity
from bistrolake.sources.partner_files import ingest_partner_files, map_entity_records
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake

# Maps each field type in bronze_fields to the type used to parse partner files.
FIELD_TYPES = {
    "integer": "bigint",
    "decimal": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "minute",
}
SALES_ENTITIES = ("ventas", "total_articles")
# Row-level data quality flags that count towards flagged_rows.
COUNTED_FLAGS = {"is_invitation", "is_anomalous", "is_reversed"}
# Referential integrity checks, as (entity, foreign key column, master table).
MASTER_DATA_REFERENCES = [
    *((entity, "article_code", "articulos") for entity in (*SALES_ENTITIES, "menu")),
    *(
        (entity, "department_code", "departamentos")
        for entity in (*SALES_ENTITIES, "articulos")
    ),
]
SUMMARY_COUNT_COLUMNS = [
    "loaded_files",
    "bronze_rows",
    "invalid_values",
    "incomplete_rows",
    "silver_rows",
    "flagged_rows",
]

Layer = dict[str, DataFrame]


def parse_declared_entities(bronze_fields: DataFrame) -> dict[str, Entity]:
    """Parse Bronze entity schemas from ``bronze_fields``, which has one row per column."""
    fields_by_entity = defaultdict(list)
    for field in sorted(bronze_fields.distinct().collect()):
        fields_by_entity[field.entity].append(field)
    return {
        name: Entity(
            name,
            ", ".join(
                f"{field.target_name} {FIELD_TYPES.get(field.field_type, 'string')}"
                for field in fields
            ),
            tuple(field.target_name for field in fields if field.is_required),
        )
        for name, fields in fields_by_entity.items()
    }


def _has_columns(layer: Layer, entity: str, *columns: str) -> bool:
    return entity in layer and set(columns) <= set(layer[entity].columns)


def to_silver(bronze: Layer, entity: str) -> DataFrame:
    """Clean one entity and add its quality flags. Cross-entity rules skip venues that lack the other entity."""
    df = bronze[entity]
    if entity == "reservas" and _has_columns(bronze, entity, "origin"):
        df = normalise_spelling_variants(df, VENUE_KEY, "origin")
    if (
        entity == "reservas"
        and _has_columns(bronze, entity, "reservation_date")
        and _has_columns(bronze, "tickets", "date")
    ):
        last_ticket_dates = (
            bronze["tickets"].groupBy(*VENUE_KEY).agg(F.max("date").alias("last_day"))
        )
        joined = look_up(df, last_ticket_dates, VENUE_KEY, "left")
        df = joined.filter("(reservation_date > last_day) IS NOT TRUE").drop("last_day")
    if entity == "tickets" and _has_columns(bronze, entity, "date", "document_total"):
        df = flag_tickets_by_inferred_rules(
            df.withColumn("ticket_date", col("date"))
        ).drop("ticket_date")
    if entity in SALES_ENTITIES and _has_columns(bronze, entity, "units", "amount"):
        df = df.withColumn("is_invitation", is_invitation())
    if entity == "tips" and _has_columns(
        bronze, entity, "tip", "document_amount", "document_total"
    ):
        df = clean_tips(df).fillna(False, "is_incoherent")
    if entity == "eventos" and _has_columns(
        bronze, entity, "fecha_inicio", "fecha_fin"
    ):
        df = df.withColumn("is_reversed", expr("fecha_inicio > fecha_fin"))
    return df.withColumns(
        {flag: col(flag).eqNullSafe(True) for flag in COUNTED_FLAGS & set(df.columns)}
    )


def _build_cross_entity_reports(silver: Layer) -> dict[str, DataFrame]:
    """Build orphan key and weather coverage reports for venues that provide both entities being compared."""
    reports = {}
    orphans = [
        orphan_keys(silver[entity], silver[master], VENUE_KEY, key_col).selectExpr(
            *VENUE_KEY,
            f"'{entity}' AS entity",
            f"'{master}' AS master_list",
            f"{key_col} AS code",
            "row_count",
        )
        for entity, key_col, master in MASTER_DATA_REFERENCES
        if _has_columns(silver, entity, key_col)
        and _has_columns(silver, master, key_col)
    ]
    if orphans:
        reports["reports/onboarding_unknown_codes"] = union_all(orphans)
    if _has_columns(silver, "tickets", "date") and _has_columns(
        silver, "meteo_diaria", "date"
    ):
        days_without_weather = orphan_keys(
            silver["tickets"], silver["meteo_diaria"], VENUE_KEY, "date"
        )
        reports["reports/onboarding_days_without_weather"] = days_without_weather
    return reports


def _build_summary_counts(
    name: str, entity: Entity, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return row-level Bronze and Silver metrics to be aggregated into the venue summary."""
    flagged_sql = " OR ".join(["false", *(COUNTED_FLAGS & set(silver.columns))])
    dates_sql = ", ".join(
        ["date(NULL)"] * 2
        + [column for column in entity.required if entity.columns[column] == "date"]
    )
    bronze_metrics = bronze.selectExpr(
        *VENUE_KEY,
        "1 AS bronze_rows",
        "invalid_values",
        "int(NOT is_complete) AS incomplete_rows",
    )
    date_range_exprs = [
        f"least({dates_sql}) AS first_date",
        f"greatest({dates_sql}) AS last_date",
    ]
    silver_metrics = silver.selectExpr(
        *VENUE_KEY,
        "1 AS silver_rows",
        f"int({flagged_sql}) AS flagged_rows",
        *date_range_exprs,
    )
    return union_all([bronze_metrics, silver_metrics]).withColumn("entity", lit(name))


@job
def partner_onboarding_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all partner exports into Bronze and Silver, and return a summary per venue and entity.

    Table schemas come from ``bronze_fields``. If a venue lacks an entity, this is reported and only the steps that
    depend on that entity are skipped.
    """
    tables = Tables(spark, data_dir)
    lake = Lake(spark, output_dir)
    entities = parse_declared_entities(tables["bronze_fields"])
    exports = tables["partner_exports"].withColumn("kind", lit("partner"))
    files = ingest_partner_files(exports).withColumn("entity", col("proposal.entity"))

    def write_layer(layer: str, build_table: Callable[[str], DataFrame]) -> Layer:
        outputs = {f"{layer}/onboarding/{name}": build_table(name) for name in entities}
        return dict(zip(entities, lake.write_all(outputs).values()))

    bronze = write_layer(
        "bronze", lambda name: map_entity_records(files, name, entities)
    )
    silver = write_layer("silver", partial(to_silver, bronze))
    summary_schema = f"venue_id bigint, entity string, {' bigint, '.join(SUMMARY_COUNT_COLUMNS)} bigint, first_date date, last_date date"
    metric_dfs = [
        create_literal_df(spark, [], summary_schema),
        files.select(*VENUE_KEY)
        .distinct()
        .withColumn("entity", explode(lit(list(entities)).cast("array<string>"))),
        files.filter("outcome = 'loaded'").selectExpr(
            *VENUE_KEY, "entity", "1 AS loaded_files"
        ),
        *(
            _build_summary_counts(name, entity, bronze[name], silver[name])
            for name, entity in entities.items()
        ),
    ]
    aggs = [
        *(F.sum(name).alias(name) for name in SUMMARY_COUNT_COLUMNS),
        F.min("first_date"),
        F.max("last_date"),
    ]
    summary = (
        union_all(metric_dfs)
        .filter(col("entity").isin(*entities))
        .groupBy(*VENUE_KEY, "entity")
        .agg(*aggs)
    )
    summary = lake.write(
        "reports/onboarding_summary",
        summary.toDF(*metric_dfs[0].columns).fillna(0, SUMMARY_COUNT_COLUMNS),
    )
    rejected_files = files.filter(
        (col("outcome") != "loaded") | ~col("entity").isin(*entities)
    ).selectExpr(
        "file_id",
        *VENUE_KEY,
        "file_name",
        "entity",
        "IF(outcome = 'loaded', 'unknown_entity', outcome) AS reason",
    )
    missing_entities = summary.filter("loaded_files = 0").select(*VENUE_KEY, "entity")
    lake.write_all(
        {
            "errors/partner_exports": rejected_files,
            "reports/absent_entities": missing_entities,
        }
        | _build_cross_entity_reports(silver)
    )
    return summary
