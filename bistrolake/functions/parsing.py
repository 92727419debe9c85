"""Strict parsers for string columns. Malformed values become null instead of raising an error."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    get,
    lit,
    make_dt_interval,
    regexp_replace,
    split,
    translate,
    try_element_at,
    when,
)

from bistrolake.functions.text import regexp_extract_or_null, typed_literal

_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_SLASH_DATE = r"(\d{2})/(\d{2})/(\d{4})"
_HOUR = r"(?:[01]\d|2[0-3])"

# Amount format of Spanish POS systems: dots as thousands separators and a comma as the decimal separator.
SPANISH_AMOUNT = r"\d{1,6}(?:\.\d{3})*,\d{2}"

# Boolean literals used in partner files.
TRUE_WORDS = ("true", "True", "1", "sí", "si")
FALSE_WORDS = ("false", "False", "0", "no")

# Days per relative date unit, keyed by the normalised prefix of the unit name.
RELATIVE_UNIT_DAYS = {"dia": 1, "semana": 7, "mes": 30, "ano": 365}

# "Más de N €" is open-ended; its upper bound is assumed to be this multiple of N.
OPEN_BAND_FACTOR = 1.25


def decimal_number(text: Column | str) -> Column:
    """Parse an optionally signed number with a point as the decimal separator."""
    return regexp_extract_or_null(text, r"\A([+-]?(?:\d+\.?\d*|\.\d+))\z").try_cast(
        "double"
    )


def whole_number(text: Column | str) -> Column:
    """Parse an integer, allowing the zero fractional part that spreadsheets add ("7.0")."""
    return regexp_extract_or_null(text, r"\A([+-]?\d+)(?:\.0*)?\z").try_cast("bigint")


def integer(text: Column | str) -> Column:
    """Parse an optionally signed integer with no fractional part."""
    return regexp_extract_or_null(text, r"\A([+-]?\d+)\z").try_cast("bigint")


def spanish_number(text: Column | str) -> Column:
    """Parse a Spanish-formatted number: "1.234,56" becomes 1234.56."""
    return translate(text, ",.", ".").try_cast("double")


def yes_or_no(text: Column) -> Column:
    """Parse a boolean by exact match against ``TRUE_WORDS`` and ``FALSE_WORDS``."""
    return when(text.isin(*TRUE_WORDS), True).when(text.isin(*FALSE_WORDS), False)


def iso_date(text: Column | str, followed_by: str = "") -> Column:
    """Parse a valid yyyy-MM-dd date; ``followed_by`` is a regex for a suffix to match and discard."""
    return regexp_extract_or_null(text, rf"\A({_ISO_DATE}){followed_by}\z").try_cast(
        "date"
    )


def parse_slash_date(text: Column | str, day_first: bool = True) -> Column:
    """Parse a valid dd/MM/yyyy date, or MM/dd/yyyy if ``day_first`` is false."""
    raw_date = regexp_extract_or_null(text, rf"\A{_SLASH_DATE}\z", 0)
    return iso_date(
        regexp_replace(raw_date, _SLASH_DATE, "$3-$2-$1" if day_first else "$3-$1-$2")
    )


def first_slash_date(text: Column | str) -> Column:
    """Parse the first dd/MM/yyyy match anywhere in the text; null if that match is not a valid date."""
    return parse_slash_date(regexp_extract_or_null(text, _SLASH_DATE, 0))


def sheet_date(text: Column | str) -> Column:
    """Parse a date cell of a POS report: dd/MM/yyyy, yyyy-MM-dd or yyyy-MM-dd HH:mm:ss."""
    return coalesce(
        parse_slash_date(text), iso_date(text, rf"(?: {_HOUR}:[0-5]\d:[0-5]\d)?")
    )


def _parse_time_interval(time_text: Column) -> Column:
    parts = split(time_text, ":").cast("array<int>")
    return make_dt_interval(lit(0), parts[0], parts[1], coalesce(get(parts, 2), lit(0)))


def time_of_day(text: Column | str) -> Column:
    """Parse HH:mm or HH:mm:ss as an interval since midnight."""
    return _parse_time_interval(
        regexp_extract_or_null(text, rf"\A({_HOUR}:[0-5]\d(?::[0-5]\d)?)\z")
    )


def duration(text: Column | str) -> Column:
    """Parse hours:mm:ss as an interval; the hours may exceed 24."""
    return _parse_time_interval(
        regexp_extract_or_null(text, r"\A(\d{1,7}:[0-5]\d:[0-5]\d)\z")
    )


def parse_relative_date(text: Column | str, today: date) -> Column:
    """The date that folded text such as "hace 4 meses" or "hace una semana" points to."""
    pattern = rf"hace (una?|\d{{1,3}}) ({'|'.join(RELATIVE_UNIT_DAYS)})"
    count = coalesce(integer(regexp_extract_or_null(text, pattern, 1)), lit(1))
    unit_days = try_element_at(
        typed_literal(RELATIVE_UNIT_DAYS, "map<string,int>"),
        regexp_extract_or_null(text, pattern, 2),
    )
    return date_sub(lit(today), (count * unit_days).cast("int"))


def parse_price_band(text: Column | str) -> tuple[Column, Column]:
    """Parse the bounds of a ``fold``-normalised price band such as "30-40 €" or "mas de 100 €"."""
    range_pattern = r"(\d+) ?- ?(\d+)"
    low, high = (
        regexp_extract_or_null(text, range_pattern, group).cast("double")
        for group in (1, 2)
    )
    open_band_low = regexp_extract_or_null(text, r"mas de (\d+)").cast("double")
    return coalesce(low, open_band_low), coalesce(
        high, open_band_low * OPEN_BAND_FACTOR
    )
