import csv
import io
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col

from bistrolake.functions import dates, delimited, numeric, parsing, text
from tests.support import make_df

COLLECTED_ON = date(2026, 8, 21)

CASES = {
    "fold": (
        text.fold,
        {
            " Tarta\u00a0 ÁRABE\n": "tarta arabe",
            "n\u0303u ﬁno…": "nu fino...",
            "": "",
            None: None,
        },
    ),
    "strip": (text.strip, {"\u00a0 a  b\t\r\n": "a  b", "  ": ""}),
    "snake_case": (
        text.snake_case,
        {" Cód. Departamento (Venta) ": "cod_departamento_venta", "¿?": ""},
    ),
    "file_stem": (
        text.file_stem,
        {"a.b.xls": "a.b", "notas": "notas", ".oculto": ".oculto"},
    ),
    "comma list": (
        lambda cell: text.split_trimmed(cell, ","),
        {"Pulpo, ,Tarta ,": ["Pulpo", "Tarta"], None: []},
    ),
    "decimal": (
        parsing.decimal_number,
        {"-12.5": -12.5, "+3": 3.0, "12,50": None, "NaN": None, "1d": None, "": None},
    ),
    "whole": (
        parsing.whole_number,
        {"7.0": 7, "-2": -2, "7.5": None, "dos": None, "9" * 30: None},
    ),
    "spanish": (parsing.spanish_number, {"75,80": 75.8, "1.234,56": 1234.56, "": None}),
    "boolean": (parsing.yes_or_no, {"sí": True, "0": False, "SI": None, None: None}),
    "iso date": (
        parsing.iso_date,
        {"2024-02-29": date(2024, 2, 29), "2026-02-29": None, "2026-07-2": None},
    ),
    "sheet date": (
        parsing.sheet_date,
        {
            "03/02/2026": date(2026, 2, 3),
            "2026-02-03 23:59:00": date(2026, 2, 3),
            "2026-02-03 24:00:00": None,
        },
    ),
    "first date": (
        parsing.first_slash_date,
        {"Fecha: 01/07/2026": date(2026, 7, 1), "31/02/2026 01/03/2026": None},
    ),
    "duration": (
        parsing.duration,
        {"25:00:30": timedelta(hours=25, seconds=30), "21:30": None, "1:60:00": None},
    ),
    "time of day": (
        parsing.time_of_day,
        {"21:30": timedelta(hours=21.5), "25:00": None, "noche": None},
    ),
    "relative date": (
        lambda cell: parsing.parse_relative_date(cell, COLLECTED_ON),
        {
            "editada hace 4 meses": COLLECTED_ON - timedelta(120),
            "hace una semana": COLLECTED_ON - timedelta(7),
            "hace un ano": COLLECTED_ON - timedelta(365),
            "hace 3 horas": None,
            "hace 1000 dias": None,
        },
    ),
    "price band": (
        lambda cell: array(*parsing.parse_price_band(cell)),
        {
            "30 - 40 €": [30, 40],
            "mas de 100 €": [100, 125],
            "€€": [None, None],
            None: [None, None],
        },
    ),
    "delimiter": (
        delimited.sniff_delimiter,
        {"a;b;c,d\n,,,,": ";", "a|b\tc": "\t", "solo": ","},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_functions(case):
    column_fn, expected = CASES[case]
    df = make_df("cell string", [(cell,) for cell in expected]).repartition(1)
    assert dict(df.select("cell", column_fn(col("cell"))).collect()) == expected


def test_parse_csv_records_matches_stdlib_reader():
    rng = random.Random(3)
    tokens = ["a", "ñ🎂", " ", '"', '""', ",", ";", "|", "\t", "\n", "\r\n"]
    files = [
        (
            "".join(rng.choices(tokens, k=rng.randrange(40))),
            rng.choice(delimited.DELIMITERS),
        )
        for _ in range(400)
    ]
    df = make_df("body string, delimiter string", files)
    for body, delimiter, records in df.select(
        "*", delimited.parse_csv_records("body", col("delimiter"))
    ).collect():
        assert records == list(
            filter(None, csv.reader(io.StringIO(body, newline=""), delimiter=delimiter))
        )


def test_large_quoted_field_is_not_truncated():
    field = 'línea, con "comillas"\n' * 20_000
    body = '\ufeffa,"' + field.replace('"', '""') + '"\n'
    assert make_df("body string", [(body,)]).select(
        delimited.parse_csv_records("body")
    ).first()[0] == [["a", field]]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    bookings_df = make_df(
        "made timestamp_ntz, due timestamp_ntz",
        [(datetime(2026, 3, 29, 2, 30), datetime(2026, 3, 29, 14))],
    )
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        result = bookings_df.select(
            dates.hours_between("made", "due"), dates.hour_start(col("made"))
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(result) == (11.5, datetime(2026, 3, 29, 2))


def test_explode_date_range_skips_reversed_and_open_ended_intervals():
    start, end = date(2026, 1, 1), date(2026, 1, 2)
    intervals_df = make_df(
        "start date, end date", [(start, end), (end, start), (start, None)]
    )
    assert [
        row[0]
        for row in intervals_df.select(
            dates.explode_date_range("start", "end")
        ).collect()
    ] == [start, end]


def test_correlation_with_constant_is_null_despite_floating_point_error():
    points_df = make_df(
        "x double, y double", [(1.0, 0.1 + 0.2), (2.0, 0.3), (3.0, 0.3)]
    )
    assert tuple(
        points_df.agg(numeric.pearson("x", "y"), numeric.pearson("x", "x")).first()
    ) == (None, pytest.approx(1))
