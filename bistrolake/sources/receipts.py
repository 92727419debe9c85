"""Parse printed receipts from word coordinates into header fields, line items and totals.

Each receipt stays in a single row. Every step is an array expression, so parsing needs no shuffle and Spark can prune
the columns that a job does not select.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_position,
    coalesce,
    expr,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from bistrolake.functions.numeric import cents
from bistrolake.functions.parsing import (
    SPANISH_AMOUNT,
    parse_slash_date,
    spanish_number,
)
from bistrolake.functions.text import (
    regexp_extract_or_null,
    file_stem,
    normalize_whitespace,
)
from bistrolake.operators.skew import ensure_min_partitions

# A word belongs to a line if it is at most this many points below the mean y-coordinate of the line's words.
LINE_TOLERANCE = 3.0
BALANCE_TOLERANCE_CENTS = 5

# POS receipt layout: ticket IDs (most reliable pattern first), other header fields and item lines.
TICKET_ID_PATTERNS = (
    r"(?iU)Fra\.?\s*Sim\.?[:\s]+([A-Z0-9]+TM[A-Z0-9]+)",
    r"(?iU)Factura[:\s]+([A-Z0-9]+TM[A-Z0-9]+)",
    r"(?iU)\b([A-Z0-9]{4,}TM[A-Z0-9]{4,})\b",
)
TABLE_NO_PATTERN = r"(?iU)Mesa[:\s]+(\d+)"
TAX_ID_PATTERN = r"(?U)\b([ABCDEFGHJNPQRSUVW]\d{7,8})\b"
PHONE_PATTERN = r"(?U)\b(\d{3}\s?\d{3}\s?\d{3})\b"
RECEIPT_DATE_PATTERN = r"(?U)\b(\d{2}/\d{2}/\d{4})\b"
RECEIPT_TIME_PATTERN = r"(?U)\b(\d{2}:\d{2})\b"
BUSINESS_NAME_PATTERN = r"(?i)RESTAURANTE|S\.L|SL"
LETTERHEAD_LINES = 15
QUANTITY_PATTERN = r"\d{1,4},\d{3}"
PRICE_PATTERN = rf"{SPANISH_AMOUNT}|INVITA\.?|INVITADO|DTO\.?"
FOOTER_PREFIXES = (
    "BASE",
    "% IVA",
    "TOTAL",
    "GRACIAS",
    "EFECTIVO",
    "TARJETA",
    "WWW.",
    "LE ATENDI",
    "CLIENTE",
    "N.I.F",
    "NOMBRE",
    "DIRECCI",
    "POBLACI",
)

HEADER_COLUMNS = [
    "ticket_id",
    "table_no",
    "tax_id",
    "phone",
    "receipt_date",
    "receipt_time",
    "business_name",
]
TOTAL_COLUMNS = [
    "base",
    "vat",
    "total",
    "cash",
    "card",
    "item_count",
    "item_sum",
    "difference",
    "is_balanced",
]

_SORTED_WORDS = """sort_array(transform(
    filter(words, w -> w.page_no IS NOT NULL AND w.x0 IS NOT NULL AND w.y0 IS NOT NULL AND w.word IS NOT NULL),
    w -> named_struct('page_no', w.page_no, 'y0', w.y0, 'x0', w.x0, 'word', w.word)))"""

# The position of each line's first word, followed by the position after the last word.
_LINE_STARTS = """aggregate(
    placed,
    named_struct('page_no', 0, 'y_sum', 0D, 'size', 0, 'next', 1, 'starts', CAST(array() AS array<int>)),
    (line, w) -> IF(
        w.page_no = line.page_no AND w.y0 - try_divide(line.y_sum, line.size) <= {tolerance}D,
        named_struct('page_no', w.page_no, 'y_sum', line.y_sum + w.y0, 'size', line.size + 1,
            'next', line.next + 1, 'starts', line.starts),
        named_struct('page_no', w.page_no, 'y_sum', w.y0, 'size', 1,
            'next', line.next + 1, 'starts', array_append(line.starts, line.next))),
    line -> array_append(line.starts, line.next))"""

_LINES = """transform(slice(starts, 1, size(starts) - 1), (start, index) -> named_struct(
    'page_no', element_at(placed, start).page_no,
    'line_text', array_join(sort_array(transform(slice(placed, start, starts[index + 1] - start),
        w -> named_struct('x0', w.x0, 'y0', w.y0, 'word', w.word))).word, ' ')))"""


def with_lines(receipt_pdfs: DataFrame, tolerance: float = LINE_TOLERANCE) -> DataFrame:
    """Return the readable receipts with their words grouped into ``lines`` (page_no, line_text) in reading order."""
    lines = transform(
        expr(_LINES),
        lambda line: line.withField(
            "line_text", normalize_whitespace(line["line_text"])
        ),
    )
    return (
        ensure_min_partitions(receipt_pdfs.filter("words IS NOT NULL"))
        .withColumn("placed", expr(_SORTED_WORDS))
        .withColumn("starts", expr(_LINE_STARTS.format(tolerance=float(tolerance))))
        .withColumn("lines", F.filter(lines, lambda line: line["line_text"] != ""))
        .drop("words", "placed", "starts")
    )


def with_header(receipts: DataFrame) -> DataFrame:
    """Add the header fields. ``ticket_id`` falls back to the file stem when no ticket number is printed."""
    letterhead = F.slice("lines.line_text", 1, LETTERHEAD_LINES)
    ticket_id_candidates = [
        regexp_extract_or_null("text", pattern) for pattern in TICKET_ID_PATTERNS
    ]
    return (
        receipts.withColumn("text", array_join("lines.line_text", "\n"))
        .withColumns(
            {
                "ticket_id": coalesce(*ticket_id_candidates, file_stem("pdf_name")),
                "table_no": regexp_extract_or_null("text", TABLE_NO_PATTERN),
                "tax_id": regexp_extract_or_null(upper("text"), TAX_ID_PATTERN),
                "phone": translate(
                    regexp_extract_or_null("text", PHONE_PATTERN), "\n", " "
                ),
                "receipt_date": parse_slash_date(
                    regexp_extract_or_null("text", RECEIPT_DATE_PATTERN)
                ),
                "receipt_time": regexp_extract_or_null("text", RECEIPT_TIME_PATTERN),
                "business_name": get(
                    F.filter(
                        letterhead, lambda line: line.rlike(BUSINESS_NAME_PATTERN)
                    ),
                    0,
                ),
            }
        )
        .drop("text")
    )


def _find_first_line(lines_col: str, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based position of the first matching line, or 0 if none matches."""
    return array_position(transform(lines_col, predicate), True).cast("int")


def _parse_item(text: Column) -> Column:
    item_pattern = rf"\A[^ ]+ (.+) ({PRICE_PATTERN}) ({PRICE_PATTERN})\z"

    def extract_price(group: int) -> Column:
        return spanish_number(
            regexp_replace(
                regexp_extract_or_null(text, item_pattern, group), r"\A[A-Z.]+\z", "0"
            )
        )

    description = coalesce(
        regexp_extract_or_null(text, item_pattern),
        regexp_extract_or_null(text, r" (.+)"),
    )
    return struct(
        spanish_number(substring_index(text, " ", 1)).alias("quantity"),
        normalize_whitespace(translate(description, ".,", "  ")).alias("product"),
        extract_price(2).alias("unit_price"),
        extract_price(3).alias("amount"),
        text.contains("INVITA").alias("is_invitation"),
    )


def with_items(receipts: DataFrame) -> DataFrame:
    """Add the ordered ``items`` array. Each item starts with a quantity and may span multiple lines."""

    def is_item_heading(line: Column) -> Column:
        return (
            line.contains("UNID")
            & line.contains("DESCRIP")
            & line.rlike("PRECIO|IMPORTE")
        )

    footer_pattern = rf"\A(?:{'|'.join(map(re.escape, FOOTER_PREFIXES))})"
    item_lines = expr("IF(footer_at > 0, slice(rest, 1, footer_at - 1), rest)")
    segments = split(
        array_join(item_lines, "\n"), rf"\n(?={QUANTITY_PATTERN}(?:[ \n]|\z))"
    )
    item_texts = F.filter(
        segments, lambda segment: segment.rlike(rf"\A{QUANTITY_PATTERN}[ \n]")
    )
    return (
        receipts.withColumn("capitals", transform("lines.line_text", upper))
        .withColumns(
            {
                "heading_at": _find_first_line("capitals", is_item_heading),
                "quantity_at": _find_first_line(
                    "capitals",
                    lambda line: line.rlike(rf"\A{QUANTITY_PATTERN}(?: |\z)"),
                ),
            }
        )
        .withColumn(
            "rest",
            expr(
                "slice(capitals, IF(heading_at > 0, heading_at + 1, greatest(quantity_at, 1)), size(lines))"
            ),
        )
        .withColumn(
            "footer_at",
            _find_first_line("rest", lambda line: line.rlike(footer_pattern)),
        )
        .withColumn(
            "item_texts",
            transform(item_texts, lambda segment: translate(segment, "\n", " ")),
        )
        .withColumn("items", transform("item_texts", _parse_item))
        .drop(
            "capitals", "heading_at", "quantity_at", "rest", "footer_at", "item_texts"
        )
    )


def _find_labelled_amounts(
    is_label: Callable[[Column], Column],
    min_offset: int,
    max_offset: int,
    min_count: int,
) -> Column:
    """Return the amounts from the first line near a label that has at least ``min_count`` of them.

    Searches from ``min_offset`` to ``max_offset`` lines below the label, inclusive. If several labels have a matching
    line, the last of those labels is used.
    """

    def find_amounts(line: Column, index: Column) -> Column:
        candidates = F.slice(
            "amounts", index + 1 + min_offset, max_offset - min_offset + 1
        )
        return when(
            is_label(line),
            get(F.filter(candidates, lambda amounts: size(amounts) >= min_count), 0),
        )

    return try_element_at(array_compact(transform("capitals", find_amounts)), lit(-1))


def with_totals(receipts: DataFrame) -> DataFrame:
    """Add tax, total and payment columns, and reconcile the total against the sum of the ``items``."""

    def is_tax_heading(line: Column) -> Column:
        return line.contains("BASE") & line.contains("IVA")

    def is_total(line: Column) -> Column:
        return (
            line.rlike(r"(?U)\bTOTAL\b")
            & ~is_tax_heading(line)
            & ~line.contains("TOTAL IVA")
        )

    def extract_last_amount(
        is_label: Callable[[Column], Column], max_offset: int
    ) -> Column:
        return spanish_number(
            try_element_at(_find_labelled_amounts(is_label, 0, max_offset, 1), lit(-1))
        )

    amount_pattern = lit(SPANISH_AMOUNT)
    item_cents = aggregate(
        "items.amount", lit(0.0), lambda acc, amount: acc + zeroifnull(cents(amount))
    )
    return (
        receipts.withColumn("capitals", transform("lines.line_text", upper))
        .withColumn(
            "amounts",
            transform(
                "capitals", lambda line: regexp_extract_all(line, amount_pattern, 0)
            ),
        )
        .withColumn("tax_line", _find_labelled_amounts(is_tax_heading, 1, 4, 3))
        .withColumns(
            {
                "base": spanish_number(get("tax_line", 0)),
                "vat_pct": spanish_number(get("tax_line", 1)),
                "vat": spanish_number(get("tax_line", 2)),
                "total": extract_last_amount(is_total, 3),
                "cash": extract_last_amount(lambda line: line.contains("EFECTIVO"), 1),
                "card": extract_last_amount(lambda line: line.contains("TARJETA"), 1),
                "item_count": size("items").cast("bigint"),
                "item_sum": when(size("items") > 0, item_cents / 100),
            }
        )
        .withColumn("difference", (cents("total") - cents("item_sum")) / 100)
        .withColumn(
            "is_balanced",
            (F.abs(cents("difference")) <= BALANCE_TOLERANCE_CENTS).eqNullSafe(True),
        )
        .drop("capitals", "amounts", "tax_line")
    )


def parse_receipts(receipt_pdfs: DataFrame) -> DataFrame:
    """Return one row per readable receipt with its lines, header fields, items and totals."""
    return with_totals(with_items(with_header(with_lines(receipt_pdfs))))


def explode_with_position(
    receipts: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode ``lines`` or ``items`` into one row per element, with its 1-based position in the receipt."""
    return (
        receipts.select("receipt_id", "venue_id", posexplode_outer(array_col))
        .filter("pos IS NOT NULL")
        .selectExpr("receipt_id", f"pos + 1 AS {position_col}", "venue_id", "col.*")
    )
