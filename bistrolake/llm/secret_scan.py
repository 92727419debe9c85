"""Detect credentials in text, including multi-part credentials.

A long token is a finding on its own. A short password, username or host is not, but a short password next to a username
or host forms a usable login. Each text is therefore scanned for credential parts, and weak parts are reported only when
an interval join finds a complementary part nearby. The scan uses only Spark expressions, and secrets never leave the
task that read the text: only kinds and positions are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from bistrolake.errors import InvalidInputError
from bistrolake.functions.arrays import let
from bistrolake.llm.documents import join_document_results, document_key, text_or_empty
from bistrolake.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A detection rule: the leftmost non-overlapping matches of ``pattern`` whose ``group`` matches ``accept``."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    accept: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_URL = r"[a-z][a-z0-9+]{1,15}://(?:[^\s/@]{1,256}@)?[\w.-]+"
_IPV4_ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"

# Detector order breaks ties between findings with the same start offset.
DETECTORS = (
    Detector(
        "assign", SECRET, _SECRET_ASSIGNMENT, strong=True, group=2, accept="^.{12}"
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{16,}", strong=True),
    Detector("short_assign", SECRET, _SECRET_ASSIGNMENT, group=2, accept="^.{4,11}$"),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pwd|pass|passphrase){_ASSIGNMENT_OPERATOR}[^\s"';,]{{4,}}""",
    ),
    Detector(
        "opaque",
        SECRET,
        r"(?<![\w+/-])[\w+/-]{32,}={0,2}",
        accept="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector("url_login", SECRET, r"(?<=://)[^\s/:@]{0,127}:[^\s/@]{3,128}(?=@)"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:user|client|key)_?id){_ASSIGNMENT_OPERATOR}[\w.@-]+",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z\d])(?:{_URL}|(?:host|server){_ASSIGNMENT_OPERATOR}[\w.-]+|{_IPV4_ADDRESS})(?::\d+)?",
    ),
)

# A scope ends at a blank line, before a [section] header and before a --- rule.
_SCOPE_BREAK = Detector("scope_break", "none", r"\n[\x20\t\r]*(?=\n|\[|---)")


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return a detector's matches, each with its distance from the previous match's end, or null if there are none."""

    def build_match_struct(gaps: Column, match: Column, ordinal: Column) -> Column:
        value = (
            regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        return struct(
            lit(rank).alias("rank"),
            *[
                lit(getattr(detector, name)).alias(name)
                for name in ("kind", "role", "strong")
            ],
            ordinal.alias("ordinal"),
            length(get(gaps, ordinal)).alias("gap"),
            length(match).alias("length"),
            value.rlike(detector.accept).alias("accepted"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = split(text, detector.pattern)
        return let(
            gaps,
            lambda bound: transform(
                matches,
                lambda match, ordinal: build_match_struct(bound, match, ordinal),
            ),
        )

    matches = regexp_extract_all(text, lit(detector.pattern), 0)
    return let(matches, lambda bound: when(size(bound) > 0, annotate_matches(bound)))


def extract_credential_parts(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Extract all weak and strong candidate parts with ``start``, exclusive ``end`` (in code points) and ``scope``."""
    text = text_or_empty()
    candidates = array_compact(
        array(
            *[
                _find_matches(text, detector, rank)
                for rank, detector in enumerate(detectors)
            ]
        )
    )

    def add_scope_breaks(match_lists: Column) -> Column:
        return when(
            size(match_lists) > 0,
            array_compact(
                array_append(match_lists, _find_matches(text, _SCOPE_BREAK, -1))
            ),
        )

    matches = docs.select(document_key(), "text").select(
        "document", inline(flatten(let(candidates, add_scope_breaks)))
    )
    is_break = col("kind") == _SCOPE_BREAK.kind
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("document", "rank").orderBy("ordinal")
    )
    return (
        matches.distinct()
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope",
            count_if(is_break).over(Window.partitionBy("document").orderBy("start")),
        )
        .filter(col("accepted") & ~is_break)
        .select("document", "scope", "start", "end", "rank", "kind", "role", "strong")
    )


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return strong or linked parts, each with ``linked_roles``: the roles of complementary parts within ``reach``.

    A secret complements an identifier or an endpoint. An overlapping identifier and secret are not linked, since they
    are the same string matched twice. The interval join is bucketed into cells of ``reach`` code points, so each part
    is compared only with nearby parts, regardless of how many the text contains.
    """

    def explode_cells(margin: int) -> DataFrame:
        first_cell = floor((col("start") - margin) / reach)
        last_cell = floor((col("end") + margin) / reach)
        return parts.withColumn("cell", explode(sequence(first_cell, last_cell)))

    join_condition = expr(f"""
        part.document = other.document AND part.scope = other.scope AND part.cell = other.cell
        AND other.start <= part.end + {reach} AND part.start <= other.end + {reach}
        AND (part.role = '{SECRET}') <> (other.role = '{SECRET}')
        AND (part.end <= other.start OR other.end <= part.start OR '{ENDPOINT}' IN (part.role, other.role))
    """)
    return (
        explode_cells(reach)
        .alias("part")
        .join(explode_cells(0).alias("other"), join_condition, "left")
        .groupBy(*[f"part.{name}" for name in parts.columns])
        .agg(sort_array(collect_set("other.role")).alias("linked_roles"))
        .filter(col("strong") | (size("linked_roles") > 0))
    )


def scan_secrets(
    docs: DataFrame, reach: int = 200, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add ``findings`` to every row: all strong parts, plus weak parts with a complementary part in the same scope within
    ``reach`` code points. Findings have start, end, kind, role, scope and linked_roles, and are sorted by start.

    Each text is scanned in full and independently, so null ids and duplicate rows do not affect the result. A null or
    empty text gets an empty list.
    """
    if reach < 1:
        raise InvalidInputError("reach must be at least one code point")
    findings = link_parts(materialize(extract_credential_parts(docs, detectors)), reach)
    sorted_parts = sort_array(
        collect_list(
            struct("start", "rank", "end", "kind", "role", "scope", "linked_roles")
        )
    )
    doc_findings = findings.groupBy("document").agg(
        transform(sorted_parts, lambda part: part.dropFields("rank")).alias("all")
    )
    return join_document_results(
        docs,
        doc_findings,
        lambda result: {"findings": coalesce(result["all"], array())},
    )
