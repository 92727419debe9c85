"""Reservation jobs: export cleaning, daily booking outcomes, and advance booking features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    hour,
    isnull,
    lit,
    weekday,
    when,
    year,
)

from bistrolake import settings
from bistrolake.errors import InvalidInputError
from bistrolake.functions.dates import timestamp_literal, hours_between
from bistrolake.functions.numeric import percent
from bistrolake.operators.imputation import Imputer, normalise_spelling_variants
from bistrolake.operators.profiling import MISSING, null_shares
from bistrolake.operators.quantiles import exact_quantiles
from bistrolake.operators.reshape import crosstab, melt
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_DAY_KEY
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

# Raw booking system statuses, grouped by outcome.
STATUS_GROUPS = {
    "completada": (
        "Sentada",
        "Llegada",
        "Cuenta solicitada",
        "Confirmada",
        "Reconfirmada",
    ),
    "no_show": ("No show",),
    "cancelada": ("Cancelado por el cliente", "Cancelado por el restaurante"),
    "liberada": ("Liberada",),
    "pendiente": ("Pendiente", "A revisar"),
}
OUTCOMES = {
    "completed": "completada",
    "cancelled": "cancelada",
    "no_show": "no_show",
    "released": "liberada",
}

# Staff enter walk-ins after the guests are seated; entry timestamps more than two hours late are unreliable.
MIN_WALK_IN_LEAD_HOURS = -2
# Columns that are nearly always empty.
SPARSE_COLUMNS = ("referrer", "entered_by", "reference_note")

ADVANCE_COUNTS = ["advance_count", "advance_guests", "advance_large_parties"]


def is_due_by_cutoff(spark: SparkSession) -> Column:
    """Return whether the reservation time is at or before the booking cutoff, or null if the time is missing."""
    return col("reservation_datetime") <= timestamp_literal(
        settings.get_booking_cutoff(spark)
    )


def enrich_reservations(reservations: DataFrame) -> DataFrame:
    """Normalise the channel and add the status group, flags and lead time to both past and future reservations."""
    status_cases = [
        when(col("status").isin(*statuses), group)
        for group, statuses in STATUS_GROUPS.items()
    ]
    return reservations.withColumns(
        {
            "origin": expr("IF(origin = 'app-movil', 'appmovil', origin)"),
            "status_group": coalesce(*status_cases),
            "is_walk_in": expr("origin <=> 'walk in'"),
            "is_large_party": expr(
                f"(people > {settings.LARGE_PARTY_THRESHOLD}) IS TRUE"
            ),
            "is_table_corrupt": expr(
                "(contains(table_no, '-') OR contains(table_no, ':')) IS TRUE"
            ),
            "lead_hours": hours_between("created_datetime", "reservation_datetime"),
        }
    ).withColumn(
        "lead_hours",
        expr(
            f"IF(is_walk_in AND lead_hours < {MIN_WALK_IN_LEAD_HOURS}, NULL, lead_hours)"
        ),
    )


def clean_reservations(reservations: DataFrame) -> DataFrame:
    """Return enriched Silver reservations, filtered to the booking cutoff because later outcomes are not yet known."""
    return enrich_reservations(
        reservations.filter(is_due_by_cutoff(reservations.sparkSession))
    ).drop(*SPARSE_COLUMNS)


def late_entries(reservations: DataFrame) -> DataFrame:
    """Count bookings created after their reservation time per channel, with the median and maximum delay in minutes."""
    late_bookings = reservations.filter(
        "created_datetime > reservation_datetime"
    ).select(
        coalesce("origin", lit(MISSING)).alias("origin"),
        (hours_between("reservation_datetime", "created_datetime") * 60).alias(
            "minutes"
        ),
    )
    delays = exact_quantiles(
        late_bookings,
        ["origin"],
        "minutes",
        {"median_delay_minutes": 0.5, "max_delay_minutes": 1.0},
    )
    return (
        late_bookings.groupBy("origin")
        .agg(count("*").alias("bookings"))
        .join(delays, "origin")
    )


def aggregate_booking_outcomes(silver_df: DataFrame) -> DataFrame:
    """Count bookings and guests per venue, day and outcome. Rate denominators exclude released bookings."""
    booking_counts = [
        expr(
            f"count_if(status_group = '{group}' AND reference_code IS NOT NULL) AS bookings_{name}"
        )
        for name, group in OUTCOMES.items()
    ]
    guest_counts = [
        expr(
            f"coalesce(sum(IF(status_group = '{group}', people, 0)), 0) AS guests_{name}"
        )
        for name, group in OUTCOMES.items()
    ]
    return (
        silver_df.filter("reservation_date IS NOT NULL")
        .groupBy(*VENUE_KEY, "reservation_date")
        .agg(*booking_counts, *guest_counts)
        .withColumn(
            "bookings_total",
            expr("bookings_completed + bookings_cancelled + bookings_no_show"),
        )
        .withColumns(
            {
                "no_show_rate": percent("bookings_no_show", "bookings_total"),
                "cancellation_rate": percent("bookings_cancelled", "bookings_total"),
                "release_rate": percent("bookings_released", "bookings_total"),
            }
        )
    )


def with_advance_bookings(
    daily_df: DataFrame, reservations: DataFrame, horizon: int = 1
) -> DataFrame:
    """Add daily aggregates of the bookings made at least ``horizon`` days in advance.

    Statuses are deliberately ignored: they are only known on the service date and would cause leakage in a forecast.
    """
    advance_bookings = (
        reservations.withColumn(
            "lead_days", datediff("reservation_date", "created_date")
        )
        .filter(col("lead_days") >= horizon)
        .groupBy(*VENUE_KEY, col("reservation_date").alias("service_date"))
        .agg(
            count("reference_code").alias("advance_count"),
            F.sum("people").alias("advance_guests"),
            count_if(col("people") > settings.LARGE_PARTY_THRESHOLD).alias(
                "advance_large_parties"
            ),
            avg("lead_days").alias("mean_lead_days"),
        )
    )
    return daily_df.join(advance_bookings, VENUE_DAY_KEY, "left").fillna(
        0, ADVANCE_COUNTS
    )


@job
def silver_reservations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver reservations and report unmapped statuses, rows excluded by the cutoff, and late entries."""
    bronze_df = Tables(spark, data_dir).validated("reservations")
    silver_df = clean_reservations(bronze_df)
    unmapped_df = enrich_reservations(bronze_df).filter("status_group IS NULL")
    outputs = Lake(spark, output_dir).write_all(
        {
            "silver/reservations": silver_df,
            "reports/unmapped_statuses": unmapped_df.groupBy("status").count(),
            "reports/reservations_cut_off": bronze_df.groupBy(*VENUE_KEY).agg(
                count_if(~is_due_by_cutoff(spark)).alias("after_cutoff"),
                count_if(isnull("reservation_datetime")).alias("without_time"),
            ),
            "reports/late_entries": late_entries(silver_df),
        }
    )
    flag_columns = ["is_walk_in", "is_large_party", "is_table_corrupt"]
    return outputs["silver/reservations"].select(
        "row_id",
        *VENUE_KEY,
        "reservation_date",
        "people",
        "origin",
        "status_group",
        *flag_columns,
        "lead_hours",
    )


@job
def silver_generic_reservations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merge_spellings: bool = True,
    cut_at_last_ticket: bool = True,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Clean a newly onboarded restaurant's reservations using venue-agnostic rules.

    The last three parameters control manually approved steps; ``reports/reservation_null_shares`` suggests columns to
    drop. If ``tickets`` is missing, the last-ticket cutoff is skipped and ``reports/skipped_sources`` lists the table.
    """
    output_columns = [
        "row_id",
        *VENUE_KEY,
        "reservation_date",
        "origin",
        "origin_changed",
        "possible_walk_in",
    ]
    if conflicting_columns := sorted(set(drop_columns) & set(output_columns)):
        raise InvalidInputError(f"the columns {conflicting_columns} cannot be dropped")
    tables = Tables(spark, data_dir, optional=["reservations", "tickets"])
    bronze_df = tables["reservations"]
    if merge_spellings:
        silver_df = normalise_spelling_variants(bronze_df, VENUE_KEY, "origin")
    else:
        silver_df = bronze_df.withColumn("origin_changed", lit(False))
    silver_df = silver_df.withColumn(
        "possible_walk_in", expr("(created_datetime > reservation_datetime) IS TRUE")
    )
    if cut_at_last_ticket and "tickets" not in tables.absent:
        last_tickets = materialize(
            tables["tickets"]
            .groupBy(*VENUE_KEY)
            .agg(F.max("ticket_date").alias("last_ticket"))
        )
        silver_df = silver_df.join(last_tickets, VENUE_KEY, "left").filter(
            "(reservation_date > last_ticket) IS NOT TRUE"
        )
    outputs = Lake(spark, output_dir).write_all(
        {
            "silver/generic_reservations": silver_df.drop("last_ticket", *drop_columns),
            "reports/reservation_null_shares": null_shares(bronze_df),
            "reports/skipped_sources": tables.absence_report(),
        }
    )
    return outputs["silver/generic_reservations"].select(*output_columns)


@job
def daily_booking_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily booking outcomes, with no-show, cancellation and release rates."""
    return aggregate_booking_outcomes(
        clean_reservations(Tables(spark, data_dir)["reservations"])
    )


@job
def booking_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate booking outcomes by channel, shift and visit year, weekday and hour, as counts and bucket shares."""
    factors = {
        "origin": col("origin"),
        "shift": col("shift"),
        "year": year("reservation_datetime").cast("string"),
        "weekday": weekday(col("reservation_datetime").cast("date")).cast("string"),
        "hour": hour("reservation_datetime").cast("string"),
    }
    buckets = (
        clean_reservations(Tables(spark, data_dir)["reservations"])
        .filter("status_group IS NOT NULL")
        .select(*VENUE_KEY, "status_group", melt(factors, "factor", "bucket"))
        .fillna(MISSING, "bucket")
    )
    return crosstab(
        buckets, [*VENUE_KEY, "factor", "bucket"], "status_group", list(STATUS_GROUPS)
    )


@job
def reservation_imputation(
    spark: SparkSession, data_dir: str, seed: int = settings.SEED
) -> DataFrame:
    """Impute missing party sizes and dining zones from the venue's other bookings using several strategies.

    Complete rows bypass imputation, so only the few rows with nulls are joined.
    """
    bookings = Tables(spark, data_dir)["reservations"].selectExpr(
        "row_id",
        *VENUE_KEY,
        "people",
        "dining_zone",
        "people IS NULL OR dining_zone IS NULL AS was_imputed",
    )
    people_imputer = Imputer(bookings, VENUE_KEY, "people")
    zone_imputer = Imputer(bookings, VENUE_KEY, "dining_zone")
    imputed_df = (
        bookings.filter("was_imputed")
        .transform(people_imputer.by_mean, "people_by_mean")
        .transform(people_imputer.by_median, "people_by_median")
        .transform(zone_imputer.by_mode, "zone_by_mode")
        .transform(people_imputer.by_draw, "people_by_draw", "row_id", seed)
        .transform(zone_imputer.by_draw, "zone_by_draw", "row_id", seed)
    )
    complete_df = bookings.filter("NOT was_imputed").selectExpr(
        "row_id",
        *VENUE_KEY,
        "double(people) AS people_by_mean",
        "double(people) AS people_by_median",
        "dining_zone AS zone_by_mode",
        "was_imputed",
        "people AS people_by_draw",
        "dining_zone AS zone_by_draw",
    )
    return complete_df.unionByName(imputed_df.select(*complete_df.columns))
