"""The restaurant group's lexicon of sentiment words, dishes, staff and attributes.

The lexicon is kept as a table because staff and dish terms grow with the number of venues. An equi-join attaches the
few matching ``entries`` to each text, and scoring then runs within each row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
    startswith,
    struct,
    substring,
    transform,
    when,
)

ENTITY_TYPES = ("dish", "staff", "attribute")
SENTIMENT_KINDS = ("positive", "negative", "negator", "intensifier")
INTENSIFIER_FACTOR = 1.5
FULL_SCORE_WORDS = 3

# Terms searched for in free text use a prefix as their join key: the longest of these lengths that fits the term.
PREFIX_LENGTHS = (32, 16, 8, 4, 2, 1)
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_PREFIX_PATTERN = rf"(?s)(?<!{_WORD_CHARACTER})(?=(.{{1,{PREFIX_LENGTHS[0]}}}))"


def _build_probes(values: Column, match_type: str) -> Column:
    return transform(
        array_distinct(coalesce(values, array())),
        lambda value: struct(
            lit(match_type).alias("compared_as"), value.alias("probe")
        ),
    )


def token_probes(tokens: Column) -> Column:
    """Build probes that match ``tokens`` exactly against sentiment words."""
    return _build_probes(tokens, "token")


def dish_probes(normalized_dishes: Column) -> Column:
    """Build probes that match an array of dish names exactly against dish terms."""
    return _build_probes(normalized_dishes, "dish")


def text_probes(normalized_text_col: str) -> Column:
    """Build probes for staff and attribute terms at every position not preceded by a word character."""
    return _build_probes(
        regexp_extract_all(normalized_text_col, lit(_PREFIX_PATTERN)), "text"
    )


class Lexicon:
    """Lookup table of sentiment words and the terms of the requested ``entity_types``."""

    def __init__(
        self, review_terms: DataFrame, entity_types: Sequence[str] = ENTITY_TYPES
    ):
        kind, term = col("kind"), col("term")
        match_type = (
            when(kind.isin(*SENTIMENT_KINDS), "token")
            .when(kind == "dish", "dish")
            .otherwise("text")
        )
        prefix = coalesce(
            *[
                when(length(term) >= size, substring(term, 1, size))
                for size in PREFIX_LENGTHS
            ]
        )
        self.terms = review_terms.filter(
            kind.isin(*SENTIMENT_KINDS, *entity_types)
        ).select(
            match_type.alias("compared_as"),
            when(match_type == "text", prefix).otherwise(term).alias("opening"),
            struct("kind", "term", "canonical").alias("entry"),
        )

    def with_entries(self, texts: DataFrame, id_col: str, *probes: Column) -> DataFrame:
        """Add an ``entries`` array of the (kind, term, canonical) structs matched by any of the row's probes."""
        prefixes = array_distinct(
            array(*[substring("probe", 1, size) for size in PREFIX_LENGTHS])
        )
        join_keys = when(col("compared_as") == "text", prefixes).otherwise(
            array("probe")
        )
        matches = (
            texts.select(id_col, concat(*probes).alias("probes"))
            .select(id_col, inline_outer("probes"))
            .withColumn("opening", explode(join_keys))
            .join(self.terms, ["compared_as", "opening"])
            .filter(startswith("probe", substring("entry.term", 1, PREFIX_LENGTHS[0])))
            .groupBy(id_col)
            .agg(collect_set("entry").alias("entries"))
        )
        return texts.join(matches, id_col, "left").withColumn(
            "entries", coalesce("entries", array())
        )


def _filter_entries_by_kind(kind: str) -> Column:
    return F.filter("entries", lambda entry: entry["kind"] == kind)


def sentiment_words() -> Column:
    """Return a struct of the terms in the row's ``entries``, grouped by sentiment kind."""
    return struct(
        *[_filter_entries_by_kind(kind)["term"].alias(kind) for kind in SENTIMENT_KINDS]
    )


def clause_score(tokens: Column, terms_by_kind: Column) -> Column:
    """Score a clause's sentiment from -1 to 1. Either of the two tokens before a word may intensify or negate it."""

    def score_token(token: Column, index: Column) -> Column:
        def get_multiplier(kind: str, factor: float) -> Column:
            is_modifier = [
                array_contains(terms_by_kind[kind], get(tokens, index - offset))
                for offset in (1, 2)
            ]
            return when(is_modifier[0] | is_modifier[1], factor).otherwise(1.0)

        weight = get_multiplier("intensifier", INTENSIFIER_FACTOR) * get_multiplier(
            "negator", -1.0
        )
        is_positive, is_negative = (
            array_contains(terms_by_kind[kind], token)
            for kind in ("positive", "negative")
        )
        return when(is_positive, weight).when(is_negative, -weight).otherwise(0.0)

    total = aggregate(
        transform(tokens, score_token), lit(0.0), lambda acc, score: acc + score
    )
    return greatest(least(total / FULL_SCORE_WORDS, lit(1.0)), lit(-1.0))


def mentions(normalized_text_col: str) -> Column:
    """Return the distinct (entity_type, entity_name) pairs for the row's ``entries`` whose full term matches.

    Staff terms must end at a word boundary; attribute terms also match as a prefix of a longer word.
    """

    def is_mentioned(entry: Column) -> Column:
        escaped_term = regexp_replace(entry["term"], r"\p{Punct}", r"\\$0")
        boundary = when(entry["kind"] == "staff", f"(?!{_WORD_CHARACTER})").otherwise(
            ""
        )
        in_text = regexp_like(
            normalized_text_col,
            concat(lit(f"(?<!{_WORD_CHARACTER})"), escaped_term, boundary),
        )
        return when(entry["kind"].isin("staff", "attribute"), in_text).otherwise(
            entry["kind"] == "dish"
        )

    def to_mention(entry: Column) -> Column:
        return struct(
            entry["kind"].alias("entity_type"), entry["canonical"].alias("entity_name")
        )

    return sort_array(
        array_distinct(transform(F.filter("entries", is_mentioned), to_mention))
    )
