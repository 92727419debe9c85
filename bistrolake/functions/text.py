"""Text normalisation for comparisons that ignore case, accents and whitespace."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    from_json,
    get,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace, including non-breaking spaces, from both ends."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s++", " "))


def unaccent(text: Column | str) -> Column:
    """Decompose to Unicode NFKD and drop the combining marks.

    Spark has no normalisation function, but it bundles ICU, whose normaliser is callable via ``java_method``. Spark
    allows that call only in projections and filters: select the result before grouping or joining on it.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    has_non_ascii = octet_length(text) > length(text)
    return coalesce(
        when(has_non_ascii, regexp_replace(decomposed, r"\p{M}++", "")), text
    )


def fold(text: Column | str) -> Column:
    """Normalise text for comparison: strip accents, lowercase and collapse whitespace."""
    return normalize_whitespace(lower(unaccent(text)))


def snake_case(text: Column | str) -> Column:
    """Convert a column header such as "Cód. Departamento" to "cod_departamento"."""
    return btrim(regexp_replace(lower(unaccent(text)), "[^a-z0-9]+", "_"), lit("_"))


def file_stem(name: Column | str) -> Column:
    """Return a file name without its extension."""
    return regexp_replace(name, r"(?<=.)\.[^.]*\z", "")


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match of ``pattern``; null when there is no match or the group is empty."""
    return get(array_remove(array(regexp_extract(text, pattern, group)), ""), 0)


def split_trimmed(text: Column | str, separator: str) -> Column:
    """Split on the ``separator`` regex into trimmed, non-empty parts; null text yields an empty array."""
    return array_remove(transform(split(coalesce(text, lit("")), separator), strip), "")


def split_lines(text: Column | str) -> Column:
    """Split on LF or CRLF."""
    return split(text, r"\r?\n")


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dictionary to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)
