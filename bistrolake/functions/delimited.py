"""CSV parsing for whole files stored in a string column, each with its own delimiter and columns.

Spark's CSV reader needs paths and a single shared schema, so these files are parsed with regexes instead.
All quantifiers are possessive, which keeps parsing time linear in the file length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    concat,
    element_at,
    format_string,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)

from bistrolake.functions.text import typed_literal

DELIMITERS = (",", ";", "\t", "|")

# A quote is special only at the start of a field. "%1$s" is the delimiter placeholder.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^%1$s\r\n]++|\r(?!\n))*+"


def sniff_delimiter(body: Column | str) -> Column:
    """Return the most frequent delimiter in the first line, breaking ties in ``DELIMITERS`` order."""
    first_line = substring_index(body, "\n", 1)
    counts = array(
        *[regexp_count(first_line, lit(f"[{delimiter}]")) for delimiter in DELIMITERS]
    )
    max_position = array_position(counts, array_max(counts)).cast("int")
    return element_at(typed_literal(DELIMITERS, "array<string>"), max_position)


def _split_fields(record: Column, delimiter: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(delimiter, record), format_string(f"[%1$s]({_FIELD})", delimiter)
    )

    def unquote(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, r'(?s)"((?:[^"]++|"")*+)"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    return transform(raw_fields, unquote)


def parse_csv_records(body: Column | str, delimiter: Column | None = None) -> Column:
    """Parse a file's records into arrays of fields, skipping any byte order mark and empty lines."""
    delimiter = lit(",") if delimiter is None else delimiter
    record_pattern = format_string(
        rf"({_FIELD}(?:[%1$s]{_FIELD})*+)(?:\r?\n|\z)", delimiter
    )
    raw_records = regexp_extract_all(
        regexp_replace(body, "\\A\ufeff", ""), record_pattern
    )
    return transform(
        array_remove(raw_records, ""), lambda record: _split_fields(record, delimiter)
    )


def get_field_by_header(
    fields: Column | str, headers: Column | str, name: str
) -> Column:
    """Return the field for the first header equal to ``name``; null if the column or the field is missing."""
    return get(fields, array_position(headers, name).cast("int") - 1)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV represents null as an empty field."""
    return when(text != "", text)
