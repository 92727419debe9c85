"""Rebuild the manually maintained booking store from its change log of creates, partial updates and cancellations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from bistrolake.functions.dates import hour_start, in_date_range
from bistrolake.functions.parsing import iso_date
from bistrolake.operators.ordered import running_totals
from bistrolake.operators.reshape import union_all
from bistrolake.operators.skew import look_up
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.tables import VenueIds
from bistrolake.storage.keyed_table import KeyedTable
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize
from bistrolake.streaming.runner import (
    FILES_PER_BATCH,
    process_pending_batches,
    first_sightings,
    upsert_stream,
    read_stream,
)

BOOKING_FIELDS = [
    "booking_date",
    "booking_time",
    "people",
    "guest_name",
    "status",
    "notes",
]
PENDING, CANCELLED = "pendiente", "cancelada"
STATUSES = (PENDING, "confirmada", CANCELLED, "no_show", "completada")
BOOKING_DAY_KEY = ["venue_id", "booking_date"]

# Row-level validation error for a change, independent of earlier changes.
_VALIDATION_ERROR = f"""CASE
    WHEN change_type = 'cancel' THEN NULL
    WHEN change_type NOT IN ('create', 'update') THEN 'unknown_type'
    WHEN change_type = 'update' AND {" AND ".join(f"{field} IS NULL" for field in BOOKING_FIELDS)} THEN 'no_fields'
    WHEN change_type = 'update' AND status NOT IN {STATUSES} THEN 'invalid_status'
    WHEN people <= 0 OR change_type = 'create' AND people IS NULL THEN 'invalid_people'
    WHEN parsed_date IS NULL AND (change_type = 'create' OR booking_date IS NOT NULL) THEN 'invalid_date' END"""

# Why a change is rejected. `made` is the ordering key (`stamp`) of the booking's earliest valid create.
_REJECTION_REASON = """CASE
    WHEN change_type = 'create' AND stamp > made THEN 'duplicate_create'
    WHEN fault IS NOT NULL THEN fault
    WHEN made IS NULL OR stamp < made THEN 'unknown_booking' END"""


def _validate_changes(changes: DataFrame) -> DataFrame:
    parsed = changes.withColumns(
        {
            "stamp": struct("changed_at", "change_id"),
            "parsed_date": iso_date("booking_date"),
        }
    )
    return parsed.withColumn("fault", F.expr(_VALIDATION_ERROR))


def compute_booking_state(changes: DataFrame) -> DataFrame:
    """Return the current state of each booking after applying ``changes``, which may be a stream.

    Replaying changes in order would require the full history, since they can arrive out of order. Instead, take each
    booking's earliest valid create and, per field, the latest value set after it. These min/max aggregates need
    constant state per booking, combine before the shuffle, and are unaffected by arrival order or redelivery.
    """
    field_exprs = {
        field: f"IF(change_type = 'cancel', NULL, {field})" for field in BOOKING_FIELDS
    } | {
        "booking_date": "IF(change_type = 'cancel', NULL, parsed_date)",
        "status": f"CASE change_type WHEN 'create' THEN '{PENDING}' WHEN 'cancel' THEN '{CANCELLED}' ELSE status END",
    }
    latest_value_sql = "max(IF(change_type = 'create' OR {0} IS NULL, NULL, struct(stamp, {0} AS value))) AS last_{0}"
    return (
        _validate_changes(changes)
        .filter("fault IS NULL")
        .withColumns({field: F.expr(expr) for field, expr in field_exprs.items()})
        .groupBy("booking_id")
        .agg(
            F.expr(
                f"min(IF(change_type = 'create', struct(stamp, venue_id, {', '.join(BOOKING_FIELDS)}), NULL)) AS made"
            ),
            F.expr(
                "max(IF(change_type = 'create', NULL, changed_at)) AS last_changed_at"
            ),
            *[F.expr(latest_value_sql.format(field)) for field in BOOKING_FIELDS],
        )
        .filter("made IS NOT NULL")
        .selectExpr(
            "booking_id",
            "made.venue_id",
            *[
                f"IF(last_{field}.stamp > made.stamp, last_{field}.value, made.{field}) AS {field}"
                for field in BOOKING_FIELDS
            ],
            "made.stamp.changed_at AS created_at",
            "greatest(made.stamp.changed_at, last_changed_at) AS updated_at",
        )
    )


def with_rejection_reason(changes: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null if accepted. ``changes`` must include each booking's earliest valid create."""
    validated = _validate_changes(changes)
    creates = validated.filter("change_type = 'create' AND fault IS NULL")
    joined = look_up(
        validated,
        creates.groupBy("booking_id").agg(F.min("stamp").alias("made")),
        ["booking_id"],
        "left",
    )
    return joined.selectExpr(*changes.columns, f"{_REJECTION_REASON} AS reason")


def upsert_rejections(changes: DataFrame, lake: Lake) -> DataFrame:
    """Upsert a stream's rejected changes into ``errors/booking_changes`` and return the table.

    A late create can only move a booking's creation time earlier. That may make a rejected change valid or supersede
    the accepted create, but never invalidates an accepted update. So only rejected changes and accepted creates are
    stored, and each batch re-evaluates them only for the bookings it affects.
    """
    spark = lake.spark
    table_name = "errors/booking_changes"
    creates = KeyedTable(
        spark, lake.path("silver/booking_creates"), ["booking_id"], changes.schema
    )
    rejections = KeyedTable(
        spark,
        lake.path(table_name),
        ["change_id"],
        changes.selectExpr("*", "string(NULL) AS reason").schema,
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        previous = union_all(
            [rejections.read(before=batch_id), creates.read(before=batch_id)]
        )
        affected = union_all(
            [
                batch,
                look_up(
                    previous, batch.select("booking_id").distinct(), ["booking_id"]
                ),
            ]
        )
        evaluated = materialize(
            with_rejection_reason(
                affected.groupBy(*changes.columns).agg(
                    F.max("reason").alias("earlier_reason")
                )
            )
        )
        rejection_updates = evaluated.filter("NOT reason <=> earlier_reason").drop(
            "earlier_reason"
        )
        accepted_creates = evaluated.filter(
            "change_type = 'create' AND reason IS NULL"
        ).select(*changes.columns)
        run_in_parallel(
            spark,
            [
                lambda: rejections.upsert(
                    rejection_updates, batch_id, "reason IS NULL"
                ),
                lambda: creates.upsert(accepted_creates, batch_id),
            ],
        )

    process_pending_batches(changes, lake, table_name, upsert_batch)
    return rejections.read()


def _upsert_bookings(changes: DataFrame, lake: Lake) -> DataFrame:
    return upsert_stream(
        compute_booking_state(changes), lake, "silver/bookings", ["booking_id"]
    )


def build_day_sheets(bookings: DataFrame) -> DataFrame:
    """Number bookings by time (nulls first) within each venue and day, and add the daily totals."""
    measures = {"sheet_position": lit(1), "guests": col("people")}
    return running_totals(
        bookings, BOOKING_DAY_KEY, ["booking_time", "booking_id"], measures
    ).selectExpr(
        "booking_id",
        *BOOKING_DAY_KEY,
        "sheet_position",
        *BOOKING_FIELDS[1:],
        "sheet_position_total AS day_bookings",
        "guests_total AS day_guests",
    )


def _compute_booking_deltas(bookings: DataFrame, sign: int) -> DataFrame:
    return bookings.filter(col("status") != CANCELLED).selectExpr(
        *BOOKING_DAY_KEY,
        f"{sign}L AS bookings",
        f"{sign}L * people AS guests",
        f"IF(status = '{PENDING}', {sign}L, 0) AS pending_bookings",
    )


@job
def booking_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply new changes to ``silver/bookings`` and record rejected ones in ``errors/booking_changes``."""
    changes = read_stream(spark, data_dir, "booking_log", files_per_batch)
    lake = Lake(spark, output_dir)
    return run_in_parallel(
        spark,
        [
            lambda: _upsert_bookings(changes, lake),
            lambda: upsert_rejections(changes, lake),
        ],
    )[0]


@job
def booking_rejected_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return rejected booking changes with one reason each. A late-arriving create can revise earlier results."""
    rejections = upsert_rejections(
        read_stream(spark, data_dir, "booking_log", files_per_batch),
        Lake(spark, output_dir),
    )
    return rejections.select(
        "change_id", "booking_id", *VENUE_KEY, "changed_at", "change_type", "reason"
    )


@job
def booking_day_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    venues: VenueIds = None,
    first: date | None = None,
    last: date | None = None,
    include_cancelled: bool = False,
) -> DataFrame:
    """Update the booking store and return the expected bookings per venue and day, numbered in time order."""
    bookings = _upsert_bookings(
        read_stream(spark, data_dir, "booking_log", FILES_PER_BATCH),
        Lake(spark, output_dir),
    )
    condition = in_date_range("booking_date", first, last) & (
        (col("status") != CANCELLED) | lit(include_cancelled)
    )
    return build_day_sheets(
        bookings.filter(
            condition if venues is None else condition & col("venue_id").isin(*venues)
        )
    )


@job
def stream_booking_day_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update expected bookings and guests per venue and day in ``gold/booking_day_totals``.

    For each changed booking, subtract its previous state from the totals and add its new state. Both tables are
    read at their pre-batch version, so replaying a batch is idempotent.
    """
    lake = Lake(spark, output_dir)
    states = compute_booking_state(
        read_stream(spark, data_dir, "booking_log", files_per_batch)
    )
    states = states.select("booking_id", *BOOKING_DAY_KEY, "people", "status")
    counted_bookings = KeyedTable(
        spark, lake.path("silver/counted_bookings"), ["booking_id"], states.schema
    )
    totals = KeyedTable(
        spark,
        lake.path("gold/booking_day_totals"),
        BOOKING_DAY_KEY,
        _compute_booking_deltas(states, 1).schema,
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_states = materialize(batch)
        previous_states = counted_bookings.read(before=batch_id).join(
            new_states, "booking_id", "left_semi"
        )
        deltas = _compute_booking_deltas(new_states, 1).union(
            _compute_booking_deltas(previous_states, -1)
        )
        new_totals = (
            totals.read(before=batch_id)
            .join(deltas, BOOKING_DAY_KEY, "left_semi")
            .union(deltas)
            .groupBy(*BOOKING_DAY_KEY)
            .agg(
                *[
                    F.sum(column).alias(column)
                    for column in ("bookings", "guests", "pending_bookings")
                ]
            )
        )
        run_in_parallel(
            spark,
            [
                lambda: counted_bookings.upsert(new_states, batch_id),
                lambda: totals.upsert(new_totals, batch_id, "bookings = 0"),
            ],
        )

    process_pending_batches(states, lake, "gold/booking_day_totals", upsert_batch)
    return totals.read()


@job
def stream_booking_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count booking changes, valid or not, per venue and hour in ``gold/booking_activity``.

    Redelivered changes are exact duplicates and are counted once, however late they arrive.
    """
    hourly_activity = (
        read_stream(spark, data_dir, "booking_log", files_per_batch)
        .select("change_id", *VENUE_KEY, "changed_at", "change_type", "people")
        .transform(first_sightings)
        .groupBy(*VENUE_KEY, hour_start(col("changed_at")).alias("hour_start"))
        .agg(
            count("*").alias("changes"),
            *[
                F.expr(f"count_if(change_type = '{change_type}') AS {change_type}s")
                for change_type in ("create", "update", "cancel")
            ],
            F.expr(
                "sum(IF(change_type = 'create' AND people > 0, people, 0)) AS guests_requested"
            ),
        )
    )
    return upsert_stream(
        hourly_activity,
        Lake(spark, output_dir),
        "gold/booking_activity",
        [*VENUE_KEY, "hour_start"],
    )
