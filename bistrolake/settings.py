"""Business dates and rules."""

from datetime import date, datetime

from pyspark.sql import SparkSession

# Session config keys for the two dates that change with each export. Many jobs depend on them.
BOOKING_CUTOFF = "spark.bistrolake.bookingCutoff"
REVIEWS_COLLECTED_ON = "spark.bistrolake.reviewsCollectedOn"

# Default planning date range for the weather outlook.
PLANNING_START = date(2026, 7, 1)
PLANNING_END = date(2026, 8, 31)

# Weekdays are numbered from Monday = 0.
CLOSING_WEEKDAY = 0
TRADING_WEEKEND = (4, 5)
CALENDAR_WEEKEND = (5, 6)

LARGE_PARTY_THRESHOLD = 20
SEED = 42


def get_booking_cutoff(spark: SparkSession) -> datetime:
    """Return the timestamp of the latest booking export. Visits after it have no outcome yet."""
    return datetime.fromisoformat(spark.conf.get(BOOKING_CUTOFF, "2026-07-09 00:00:00"))


def get_review_collection_date(spark: SparkSession) -> date:
    """The day on which the reviews were collected; relative dates such as "hace 4 meses" count back from it."""
    return date.fromisoformat(spark.conf.get(REVIEWS_COLLECTED_ON, "2026-08-21"))


def get_effective_settings(spark: SparkSession) -> dict[str, str]:
    """Return all session settings that affect results, used to detect stale stored results."""
    return {
        BOOKING_CUTOFF: str(get_booking_cutoff(spark)),
        REVIEWS_COLLECTED_ON: str(get_review_collection_date(spark)),
    }
