"""Tests for source readers on edge-case input. All names, numbers and malformed contents are synthetic."""

import json
from datetime import date, datetime

import pytest

from bistrolake import settings
from bistrolake.errors import DataCheckError
from bistrolake.plans import reservations, reviews
from bistrolake.plans.receipts import reconcile_receipts
from bistrolake.plans.weather import bronze_weather_blocks
from bistrolake.sources import csv_files, partner_files, receipts
from bistrolake.sources.lexicon import Lexicon
from bistrolake.sources.markdown import chunk_markdown
from bistrolake.sources.partner_entities import ENTITIES
from bistrolake.sources.tables import Tables
from bistrolake.sources.uploads import read_text_folder
from tests.support import write_input_tables, make_df, collect_sorted


def interleave_nulls(*cells: str | None) -> list:
    return [value for cell in cells for value in (cell, None)]


def text_files(kind: str, *bodies: str | None, proposals=None):
    proposals = proposals or [None] * len(bodies)
    return make_df(
        "text_files",
        [
            (n, 1, kind, f"f{n}.txt", *pair)
            for n, pair in enumerate(zip(bodies, proposals))
        ],
    )


def proposal(entity: str | None, column_mapping: dict[str, str], **overrides) -> dict:
    renames = [
        {"source_name": source, "target_name": target}
        for source, target in column_mapping.items()
    ]
    return {
        "entity": entity,
        "approved": True,
        "header_row": 0,
        "day_first": True,
        "renames": renames,
    } | overrides


def test_parses_multiline_calendar_records():
    body = "﻿nombre_evento,fecha_inicio,intensidad_sugerida\r\n"
    body += '"Feria,\n""grande""",2027-02-30,2.5\r\n\r\nB,2027-03-01'
    entries_df = csv_files.parse_calendar_entries(text_files("events", body, None, ""))
    assert collect_sorted(
        entries_df, "record_no", "title", "start_date", "intensity", "is_complete"
    ) == [
        (1, 'Feria,\n"grande"', None, None, False),
        (2, "B", date(2027, 3, 1), None, True),
    ]


def test_partner_ingestion_requires_approval_and_detects_header_row():
    body = "Listado;;\n Día ;Pax;Nota\n01/02/2026;2;x"
    column_mapping = {"día": "reservation_date", "PAX": "people"}
    proposals = [
        proposal("reservas", column_mapping),
        proposal("reservas", column_mapping, header_row=2),
        proposal("reservas", column_mapping, header_row=9),
        proposal("reservas", column_mapping, approved=None),
        proposal(None, {}),
        None,
        proposal("reservas", {}) | {"renames": None},
    ]
    files_df = partner_files.ingest_partner_files(
        text_files("partner", *[body] * 7, proposals=proposals)
    )
    assert [
        row[1:]
        for row in collect_sorted(
            files_df, "file_id", "outcome", "header_row", "matched_names", "data_rows"
        )
    ] == [
        ("loaded", 1, 2, 1),
        ("loaded", 1, 2, 1),
        *[
            (outcome, None, None, None)
            for outcome in ("unreadable", "unapproved", "unrecognized", "no_proposal")
        ],
        ("loaded", 0, 0, 2),
    ]


def test_date_format_is_resolved_per_partner_file():
    column_mapping = {"d": "reservation_date", "h": "reservation_time"}
    bodies = [
        "d,h,D,nota\n01/02/2026,21:30,otra\n02/13/2026,tarde",
        "d\n01/02/2026",
        "d\n01/02/2026",
    ]
    proposals = [
        proposal("reservas", column_mapping, day_first=day_first)
        for day_first in (True, None, False)
    ]
    files_df = partner_files.ingest_partner_files(
        text_files("partner", *bodies, proposals=proposals)
    )
    records_df = partner_files.map_entity_records(files_df, "reservas")
    assert collect_sorted(
        records_df,
        "file_id",
        "reservation_date",
        "reservation_datetime",
        "extras.field",
    ) == [
        (0, date(2026, 1, 2), datetime(2026, 1, 2, 21, 30), ["otra", ""]),
        (0, date(2026, 2, 13), None, ["", ""]),
        (1, date(2026, 2, 1), datetime(2026, 2, 1), []),
        (2, date(2026, 1, 2), datetime(2026, 1, 2), []),
    ]


def test_every_partner_entity_can_be_loaded():
    sample_by_type = {
        "date": "13/02/2026",
        "timestamp": "2026-02-13T10:00",
        "bigint": "4.0",
        "double": "1.5",
        "string": "x",
    }
    bodies = [
        ",".join(entity.required)
        + "\n"
        + ",".join(sample_by_type[entity.columns[name]] for name in entity.required)
        for entity in ENTITIES.values()
    ]
    proposals = [
        proposal(name, dict(zip(entity.required, entity.required)))
        for name, entity in ENTITIES.items()
    ]
    files_df = partner_files.ingest_partner_files(
        text_files("partner", *bodies, proposals=proposals)
    )
    for name in ENTITIES:
        assert collect_sorted(
            partner_files.map_entity_records(files_df, name), "is_complete"
        ) == [(True,)], name


def test_proposals_are_inferred_from_approved_mappings_and_never_auto_approved():
    approved = proposal(
        "facturas", {"Nº": "ticket_id", "Emitida": "fecha", "A pagar": "total"}
    )
    unapproved = proposal(
        "menu", {"Aparato": "article_code", "Fallo": "article_name"}, approved=False
    )
    bodies = [
        "",
        "",
        "Uso interno||\nEMITIDA|a pagar|Cobro\n06/16/2026|9|caja",
        "Aparato;Fallo\nhorno;frío",
        None,
    ]
    files_df = text_files(
        "partner", *bodies, proposals=[approved, unapproved, None, None, None]
    )
    proposal_columns = [
        "entity",
        "approved",
        "header_row",
        "day_first",
        "target_names",
        "missing_required",
    ]
    assert collect_sorted(
        partner_files.propose_mappings(files_df), "file_id", *proposal_columns
    ) == [
        (2, "facturas", False, 1, False, ["fecha", "total"], ["ticket_id"]),
        (3, None, False, None, None, None, None),
        (4, None, False, None, None, None, None),
    ]


def test_holdout_mappings_are_inferred_from_remaining_files(spark, medium_dir):
    files_df = Tables(spark, medium_dir)["text_files"]
    holdout_df = files_df.filter("proposal.approved AND file_id % 3 = 0")
    expected_df = partner_files.ingest_partner_files(holdout_df).filter(
        "matched_names > 0"
    )
    remaining_df = files_df.filter("proposal IS NOT NULL AND file_id % 3 > 0")
    proposals_df = partner_files.propose_mappings(
        remaining_df.unionByName(holdout_df.drop("proposal"), allowMissingColumns=True)
    )
    expected_rows = collect_sorted(
        expected_df, "file_id", "proposal.entity", "header_row"
    )
    assert expected_rows and set(expected_rows) <= set(
        collect_sorted(proposals_df, "file_id", "entity", "header_row")
    )


def test_words_are_grouped_into_lines_by_mean_vertical_position():
    words = [
        (1, 9.0, 0.0, "b"),
        (1, 1.0, 3.0, "a"),
        (1, 20.0, 4.5, "c"),
        (1, 0.0, 5.6, "d"),
        (2, 0.0, 0.0, "e"),
    ]
    words += [None, (1, None, 0.0, "sin sitio"), (1, 0.0, 50.0, "\u00a0")]
    receipts_df = make_df(
        "receipt_pdfs",
        [(1, 1, "a.pdf", words), (2, 1, "b.pdf", []), (3, 1, "c.pdf", None)],
    )
    lines_df = receipts.explode_with_position(
        receipts.with_lines(receipts_df), "lines", "line_no"
    )
    assert collect_sorted(lines_df, "line_no", "page_no", "line_text") == [
        (1, 1, "a b c"),
        (2, 1, "d"),
        (3, 2, "e"),
    ]


def test_parses_multiline_receipt_items_and_reconciles_totals():
    receipt_lines = [
        "Restaurante Ejemplo",
        "Cliente de paso",
        "2,000 Guiso de",
        "faisán. 600,00 1.200,00",
        "1,000 Café INVITA. INVITA.",
        "1,000",
        "1,000 Pan",
        "Base % IVA Total IVA",
        "1.090,91 10,00 109,09",
        "TOTAL",
        "1.200,05",
    ]
    words = [
        (1, float(x), 10.0 * y, word)
        for y, line in enumerate(receipt_lines)
        for x, word in enumerate(line.split())
    ]
    parsed_df = receipts.parse_receipts(
        make_df(
            "receipt_pdfs", [(1, 1, "sin.numero.pdf", words), (2, 1, "vacio.pdf", [])]
        )
    )
    receipt, empty_receipt = sorted(parsed_df.collect())
    assert list(map(tuple, receipt["items"])) == [
        (2.0, "GUISO DE FAISÁN", 600.0, 1200.0, False),
        (1.0, "CAFÉ", 0.0, 0.0, True),
        (1.0, "PAN", None, None, False),
    ]
    assert (receipt.ticket_id, receipt.base, receipt.vat, receipt.total) == (
        "sin.numero",
        1090.91,
        109.09,
        1200.05,
    )
    assert (receipt.difference, receipt.is_balanced) == (0.05, True)
    assert (
        empty_receipt.item_count,
        empty_receipt.item_sum,
        empty_receipt.is_balanced,
    ) == (0, None, False)


def test_amount_and_date_must_match_same_ticket_version():
    monday = date(2026, 6, 1)
    tuesday = date(2026, 6, 2)
    tickets_df = make_df(
        "tickets",
        [(1, "T", monday, 10.0), (1, "T", monday, 10.0), (1, "T", tuesday, 20.0)],
    )
    receipt_rows = [
        ("T", 10.05, monday),
        ("T", 10.06, monday),
        ("T", 20.0, monday),
        ("T", None, monday),
        ("X", 10.0, monday),
    ]
    receipts_df = make_df(
        "receipt_id int, venue_id bigint, ticket_id string, total double, receipt_date date",
        [(receipt_id, 1, *row) for receipt_id, row in enumerate(receipt_rows)],
    )
    outcomes = [
        row[1:]
        for row in collect_sorted(
            reconcile_receipts(receipts_df, tickets_df),
            "receipt_id",
            "ticket_rows",
            "outcome",
        )
    ]
    known_ticket_outcomes = [
        (3, outcome)
        for outcome in ("matched", "amount_differs", "date_differs", "no_total")
    ]
    assert outcomes == [*known_ticket_outcomes, (0, "unknown_document")]


def test_markdown_sections_are_prefixed_with_document_title():
    body = "# Casa\r\nIntro\r\n## Vacía\r\n\r\n##  Horario \r\nDe 1 a 4\r\n### Verano\r\nDe 2 a 5\r\n"
    chunks_df = chunk_markdown(
        text_files("knowledge", body, "Una línea", "x\n## A\nb", None)
    )
    assert collect_sorted(
        chunks_df, "file_id", "chunk_no", "heading", "chunk_text"
    ) == [
        (0, 0, None, "# Casa\nIntro"),
        (0, 1, "Horario", "# Casa\n## Horario\nDe 1 a 4\n### Verano\nDe 2 a 5"),
        (1, 0, None, "Una línea"),
        (2, 0, "A", "# f2\n## A\nb"),
    ]


def test_aspect_sentiment_uses_clause_that_mentions_entity():
    terms = [
        ("rico", "positive"),
        ("seco", "negative"),
        ("no", "negator"),
        ("muy", "intensifier"),
        ("flan", "dish"),
    ]
    lexicon_rows = [
        (term, kind, term.title())
        for term, kind in [*terms, ("ana", "staff"), ("precio", "attribute")]
    ]
    text = "Relleno. " * 3000 + "El FLAN no muy rico, pero Ána rico; precios seco"
    reviews_df = make_df(
        "reviews",
        [{"review_id": 1, "review_text": text, "dishes_mentioned": " FLÁN, otro"}],
    )
    scored_df = reviews.with_aspects(
        reviews.clean_reviews(reviews_df),
        Lexicon(make_df("review_terms", lexicon_rows)),
    )
    assert collect_sorted(
        reviews.explode_aspects(scored_df),
        "entity_name",
        "aspect_score",
        "aspect_label",
    ) == [
        ("Ana", 0.233333333, "Positivo"),
        ("Flan", -0.35, "Negativo"),
        ("Precio", -0.233333333, "Negativo"),
    ]


def test_booking_cutoff_is_inclusive_and_read_from_session_conf(spark):
    bookings_df = make_df(
        "reservations", [(day, 1, None, datetime(2026, 7, day)) for day in (9, 10, 11)]
    )
    assert collect_sorted(reservations.clean_reservations(bookings_df), "row_id") == [
        (9,)
    ]
    spark.conf.set(settings.BOOKING_CUTOFF, "2026-07-10")
    try:
        assert collect_sorted(
            reservations.clean_reservations(bookings_df), "row_id"
        ) == [(9,), (10,)]
    finally:
        spark.conf.unset(settings.BOOKING_CUTOFF)


def test_schema_validation_rejects_table_with_missing_columns(spark, tmp_path):
    make_df("venue_id bigint", [(1,)]).write.parquet(str(tmp_path / "tickets.parquet"))
    with pytest.raises(DataCheckError, match="document_total"):
        Tables(spark, str(tmp_path)).validated("tickets")


def test_bronze_schema_includes_every_source_measure(spark, tmp_path, lake):
    body = "time,relative_humidity_2m (%),pm2.5,VENUE_ID\n2026-07-01T10:00,40,9,3\n"
    body += "time,snowfall_sum (cm)\n2026-07-01,1.5"
    bronze_weather_blocks(
        spark,
        write_input_tables(tmp_path, text_files=[(1, 7, "weather", "w.csv", body)]),
        lake.root,
    )
    hourly_columns = ["venue_id", "relative_humidity_2m", "pm2_5", "VENUE_ID_", "rain"]
    assert collect_sorted(lake.read("bronze/hourly_weather"), *hourly_columns) == [
        (7, 40, 9, 3, None)
    ]
    assert collect_sorted(lake.read("bronze/daily_weather"), "snowfall_sum") == [(1.5,)]


def test_reads_uploaded_text_files_into_dataframe(spark, tmp_path):
    for name in ("knowledge/menú del día.md", "knowledge/notas.txt", "suelto.md"):
        path = tmp_path / "venue_id=7" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("# Menú", encoding="utf-8")
    assert collect_sorted(read_text_folder(spark, str(tmp_path))) == [
        (1, 7, "knowledge", "menú del día.md", "# Menú", None)
    ]
