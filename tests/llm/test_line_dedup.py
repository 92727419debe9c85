from bistrolake.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)
from tests.support import collect_sorted


def outcome(rows: list[tuple], **kwargs) -> list[tuple]:
    return collect_sorted(
        drop_shared_lines(documents(rows), **kwargs),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


def test_shared_line_is_kept_only_in_first_document_including_repeats():
    rows = [
        (7, "\tCOOKIE notice \r\nmine\n\ncookie notice\n"),
        (3, "Cookie notice\nCookie notice"),
        (9, "cookie notice"),
        (8, "only here, twice\nonly here, twice"),
    ]
    assert outcome(rows) == [
        (3, rows[1][1], 2, 0),
        (7, "mine\n\n", 5, 2),
        (8, rows[3][1], 2, 0),
        (9, "", 1, 1),
    ]


def test_dedup_keys_count_code_points_and_lowercase_only_ascii():
    first = "123456789\n1234567890\n😀😀😀😀😀\nÉcole Normale\ninner  spaces"
    second = " 123456789 \n1234567890\n😀😀😀😀😀\nécole normale\nÉCOLE NORMALE\ninner spaces\n 1234567890"
    expected = " 123456789 \n😀😀😀😀😀\nécole normale\ninner spaces\n 1234567890"
    assert outcome([(1, first), (2, second)]) == [(1, first, 5, 0), (2, expected, 7, 2)]


def test_threshold_counts_documents_not_lines():
    rows = [(1, "a\nb\nb"), (2, "a\nb\nb"), (3, "a")]
    assert outcome(rows, min_documents=3, min_chars=1) == [
        (1, "a\nb\nb", 3, 0),
        (2, "b\nb", 3, 1),
        (3, "", 1, 1),
    ]


def test_handles_very_long_document():
    lines = [f"line number {i}" for i in range(100_000)]
    assert outcome([(1, "\n".join(lines[::2])), (2, "\n".join(lines))])[1] == (
        2,
        "\n".join(lines[1::2]),
        100_000,
        50_000,
    )


def test_handles_edge_cases():
    line = "a line that is shared"
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, f"x\n{line}"),
        (2, f"{line}\ny"),
        (3, None),
        (4, ""),
    ]
    result = drop_shared_lines(with_clashing_columns(documents(rows), "n_lines"))
    assert collect_sorted(result, "doc_id", "text", "n_lines") == [
        (1, line, 1),
        (1, line, 1),
        (2, "x", 2),
        (2, "y", 2),
        (3, None, 1),
        (4, "", 1),
        (None, line, 1),
    ]
    assert_clashing_columns_survive(result)
    assert outcome([]) == []
