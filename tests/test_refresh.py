"""Tests that merges and the layered refresh are idempotent and resumable."""

from datetime import date, datetime

from bistrolake import settings
from bistrolake.operators.tfidf import TfidfIndex
from bistrolake.plans.daily import gold_daily_master
from bistrolake.plans.knowledge import document_search
from bistrolake.plans.refresh import OPTIONAL_SOURCES, layered_refresh, refresh
from bistrolake.plans.tickets import ticket_report_merge
from bistrolake.plans.weather import silver_weather_merge
from bistrolake.sources.tables import Tables
from tests.support import assert_same_rows, write_input_tables, collect_sorted

DAY = date(2026, 7, 8)
STORED_TICKETS = [
    (1, "A", DAY, 99.0, 1, "undated.xls"),
    (1, "A", DAY, 10.0, 1, "dated.xls", None, None, DAY),
    (1, "B", DAY, 20.0, 1, "undated.xls"),
]


def make_ticket_listing(file_name: str, **totals: str) -> list[tuple]:
    rows = [
        [None, "08/07/2026", None, document_id, None, total, None, "1"]
        for document_id, total in totals.items()
    ]
    sheet = [["Documentos con emisión de comprobante"], *rows]
    return [(1, file_name, row_no, cells) for row_no, cells in enumerate(sheet)]


def test_ticket_batches_are_upserted_into_stored_table(spark, tmp_path, lake):
    def run_merge(data_dir: str) -> list[tuple]:
        return collect_sorted(
            ticket_report_merge(spark, data_dir, lake.root),
            "document_id",
            "document_total",
            "merge_action",
        )

    monday_dir = write_input_tables(
        tmp_path / "monday",
        tickets=STORED_TICKETS,
        sheet_rows=make_ticket_listing("1.xls", B="21", C="30"),
    )
    assert run_merge(monday_dir) == [
        ("A", 10, "kept"),
        ("B", 21, "replaced"),
        ("C", 30, "inserted"),
    ]
    assert [row[:2] for row in run_merge(monday_dir)] == [
        ("A", 10),
        ("B", 21),
        ("C", 30),
    ]
    tuesday_dir = write_input_tables(
        tmp_path / "tuesday",
        tickets=STORED_TICKETS,
        sheet_rows=make_ticket_listing("2.xls", D="40"),
    )
    assert run_merge(tuesday_dir) == [
        ("A", 10, "kept"),
        ("B", 21, "kept"),
        ("C", 30, "kept"),
        ("D", 40, "inserted"),
    ]


def test_rerun_picks_up_base_table_changes_and_writes_only_changed_keys(
    spark, tmp_path, lake
):
    data_dir = write_input_tables(
        tmp_path,
        tickets=[*STORED_TICKETS, (1, "Z", DAY, 1.0, 1)],
        sheet_rows=make_ticket_listing("1.xls", B="21"),
    )
    ticket_report_merge(spark, data_dir, lake.root)
    reexported_tickets = [
        (1, document_id, DAY, 11.0, 1, "later.xls", None, None, date(2026, 8, 1))
        for document_id in "ABN"
    ]
    write_input_tables(
        tmp_path,
        tickets=reexported_tickets,
        sheet_rows=make_ticket_listing("2.xls", C="30"),
    )
    assert collect_sorted(
        ticket_report_merge(spark, data_dir, lake.root)
    ) == collect_sorted(ticket_report_merge(spark, data_dir))
    changes_df = spark.read.parquet(lake.path("silver/current_tickets/changes/1"))
    assert collect_sorted(changes_df, "document_id", "document_total") == [
        ("A", 11),
        ("C", 30),
        ("N", 11),
    ]


def test_weather_rerun_picks_up_day_added_to_base_table(spark, tmp_path, lake):
    for days in (1, 2):
        data_dir = write_input_tables(
            tmp_path, weather_days=[(1, date(2026, 7, days), 20.0)], text_files=[]
        )
        assert silver_weather_merge(spark, data_dir, lake.root).count() == days
    assert (
        spark.read.parquet(lake.path("silver/weather_history/changes/1")).count() == 1
    )


def test_cutoff_change_rebuilds_gold(spark, tmp_path, lake):
    reservation = {
        "reservation_date": DAY,
        "reservation_datetime": datetime(2026, 7, 8, 21),
        "reference_code": "R",
    }
    data_dir = write_input_tables(
        tmp_path / "data",
        tickets=STORED_TICKETS,
        reservations=[{"venue_id": 1, "status": "Sentada", **reservation}],
    )
    assert collect_sorted(
        layered_refresh(spark, data_dir, lake.root), "bookings_total"
    ) == [(1,)]
    spark.conf.set(settings.BOOKING_CUTOFF, "2026-07-08 12:00:00")
    try:
        assert collect_sorted(
            layered_refresh(spark, data_dir, lake.root), "bookings_total"
        ) == [(0,)]
    finally:
        spark.conf.unset(settings.BOOKING_CUTOFF)


def test_search_index_is_rebuilt_only_when_documents_change(
    spark, tmp_path, lake, monkeypatch
):
    data_dir = write_input_tables(
        tmp_path / "data", documents=[(1, "arroz negro")], benchmark=[(7, "arroz")]
    )
    assert collect_sorted(document_search(spark, data_dir, lake.root), "doc_id") == [
        (1,)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(TfidfIndex, "save", None)
        assert collect_sorted(
            document_search(spark, data_dir, lake.root), "doc_id"
        ) == [(1,)]
    write_input_tables(tmp_path / "data", documents=[(2, "arroz")])
    assert collect_sorted(
        document_search(spark, data_dir, lake.root), "hit_rank", "doc_id"
    ) == [(1, 2), (2, 1)]


def test_weather_download_overwrites_entire_day_idempotently(spark, tmp_path, lake):
    downloads = [
        (
            n,
            1,
            "weather",
            "w.csv",
            f"time,x\ntime,temperature_2m_max (°C)\n2026-07-08,3{n}",
        )
        for n in (2, 1)
    ]
    data_dir = write_input_tables(
        tmp_path, weather_days=[(1, DAY, 20.0, 10.0)] * 2, text_files=downloads
    )
    for _ in range(2):
        merged_df = silver_weather_merge(spark, data_dir, lake.root)
        assert collect_sorted(
            merged_df, "temperature_max", "temperature_min", "merge_action"
        ) == [(32, None, "replaced")]


def test_refresh_resumes_and_restarts_only_on_new_input(spark, tmp_path, lake):
    def load_sources() -> Tables:
        return Tables(spark, data_dir, optional=OPTIONAL_SOURCES)

    def refresh_gold() -> list[tuple]:
        return collect_sorted(
            layered_refresh(spark, data_dir, lake.root),
            "revenue",
            "ticket_count",
            "has_new_tickets",
        )

    data_dir = write_input_tables(tmp_path / "data", tickets=STORED_TICKETS)
    assert refresh(load_sources(), lake, until="bronze") == ["bronze"]
    assert refresh(load_sources(), lake) == ["silver", "gold"]
    assert refresh(load_sources(), lake) == []
    assert refresh_gold() == [(30, 2, False)]
    assert [
        row[0] for row in collect_sorted(lake.read("reports/absent_sources"))
    ] == sorted(OPTIONAL_SOURCES)
    write_input_tables(
        tmp_path / "data",
        sheet_rows=[
            *make_ticket_listing("1.xls", B="21", C="30"),
            (1, "turnos.xls", 0, ["Persona"]),
        ],
    )
    assert refresh_gold() == [(61, 3, True)]
    assert collect_sorted(lake.read("errors/workbooks"), "source_file") == [
        ("turnos.xls",)
    ]


def test_downstream_jobs_can_read_refreshed_tables(spark, small_dir, lake):
    refreshed_df = layered_refresh(spark, small_dir, lake.root).drop("has_new_tickets")
    rebuilt_df = gold_daily_master(spark, f"{lake.path('silver/current')},{small_dir}")
    assert_same_rows(
        rebuilt_df.select(*refreshed_df.columns).toArrow(), refreshed_df.toArrow()
    )
