"""Test partner onboarding with synthetic exports that include deliberately malformed values."""

from datetime import date, datetime

from bistrolake.plans.onboarding import partner_onboarding_run
from tests.support import write_input_tables, collect_sorted

FIELDS = {
    "reservas": "reservation_date:date* people:integer* origin:text",
    "tickets": "date:date* document_total:decimal*",
    "ventas": "article_code:integer* units:decimal* amount:decimal*",
    "articulos": "article_code:integer*",
    "tips": "document_amount:decimal tip:decimal* document_total:decimal",
    "eventos": "fecha_inicio:date* fecha_fin:date",
    "meteo_diaria": "date:date*",
    "meteo_horaria": "datetime:timestamp*",
}
EXPORTS = [
    (
        1,
        "reservas",
        "02/06/2026,2,App-Movil\n03/06/2026,4.0,appmovil\n04/06/2026,1,appmovil\nayer,dos,",
    ),
    (2, "reservas", "2027-01-01,2,web"),
    (1, "tickets", "2026-06-01,5\n" + "2026-06-03,5\n" * 20 + ", "),
    (1, "ventas", "1,2,0\n7,2,\n7,0,0"),
    (1, "ventas", "1,2,0"),
    (1, "articulos", "1"),
    (1, "tips", "10,11,21\n10,1,12\n,5,5"),
    (1, "eventos", "06/13/2026,06/06/2026\n06/01/2026,"),
    (1, "meteo_diaria", "2026-06-03"),
    (
        1,
        "meteo_horaria",
        " 2026-06-03 23:59 \n2026-06-03 24:00\n2026-06-03T10:00\n2026-06-03 10:00:00",
    ),
]


def make_export(
    file_id: int, venue_id: int, entity: str, csv_body: str, approved: bool = True
) -> tuple:
    targets = [field.split(":")[0] for field in FIELDS.get(entity, "x").split()]
    renames = [
        {"source_name": f"col {target}", "target_name": target} for target in targets
    ]
    header = ",".join([*(f"COL {target}" for target in targets), "Nota"])
    proposal = {
        "entity": entity,
        "approved": approved,
        "header_row": 1,
        "day_first": True,
        "renames": renames,
    }
    return file_id, venue_id, f"{entity}.csv", f"{header}\n{csv_body}", proposal


def test_onboarding_loads_entities_to_silver_and_skips_missing_entities(
    spark, tmp_path, lake
):
    fields = [
        (entity, *field.rstrip("*").split(":"), "*" in field)
        for entity in FIELDS
        for field in FIELDS[entity].split()
    ]
    exports = [make_export(file_id, *row) for file_id, row in enumerate(EXPORTS)]
    exports += [
        make_export(98, 2, "tickets", "2026-01-01,1", approved=False),
        make_export(99, 3, "nominas", "1"),
    ]
    summary_df = partner_onboarding_run(
        spark,
        write_input_tables(tmp_path, partner_exports=exports, bronze_fields=fields),
        lake.root,
    )
    assert (
        summary_df.count()
        == 3 * len(FIELDS)
        == lake.read("reports/absent_entities").count() + 9
    )
    assert set(
        collect_sorted(summary_df.filter("loaded_files = 0").drop("venue_id", "entity"))
    ) == {(0,) * 6 + (None, None)}
    assert collect_sorted(summary_df.filter("loaded_files > 0")) == [
        (1, "articulos", 1, 1, 0, 0, 1, 0, None, None),
        (1, "eventos", 1, 2, 0, 0, 2, 1, date(2026, 6, 1), date(2026, 6, 13)),
        (1, "meteo_diaria", 1, 1, 0, 0, 1, 0, date(2026, 6, 3), date(2026, 6, 3)),
        (1, "meteo_horaria", 1, 4, 3, 3, 4, 0, None, None),
        (1, "reservas", 1, 4, 2, 1, 3, 0, date(2026, 6, 2), date(2026, 6, 3)),
        (1, "tickets", 1, 22, 1, 1, 22, 0, date(2026, 6, 1), date(2026, 6, 3)),
        (1, "tips", 1, 3, 0, 0, 3, 1, None, None),
        (1, "ventas", 2, 4, 0, 1, 4, 2, None, None),
        (2, "reservas", 1, 1, 0, 0, 1, 0, date(2027, 1, 1), date(2027, 1, 1)),
    ]

    def collect_silver(entity: str, *columns: str) -> list[tuple]:
        return collect_sorted(lake.read(f"silver/onboarding/{entity}"), *columns)

    assert collect_silver("reservas", "origin") == [
        ("appmovil",),
        ("appmovil",),
        ("web",),
        (None,),
    ]
    assert set(collect_silver("tickets", "weekday", "is_closing_day")) == {
        (0, True),
        (2, False),
        (None, False),
    }
    assert collect_silver("tips", "tip", "is_anomalous", "is_incoherent") == [
        (1, False, True),
        (5, False, False),
        (11, True, False),
    ]
    assert collect_silver("meteo_horaria", "datetime", "extras.header")[0] == (
        datetime(2026, 6, 3, 23, 59),
        ["Nota"],
    )
    assert collect_sorted(lake.read("errors/partner_exports"), "file_id", "reason") == [
        (98, "unapproved"),
        (99, "unknown_entity"),
    ]
    assert collect_sorted(lake.read("reports/onboarding_unknown_codes")) == [
        (1, "ventas", "articulos", 7, 2)
    ]
    assert collect_sorted(lake.read("reports/onboarding_days_without_weather")) == [
        (1, date(2026, 6, 1), 1)
    ]
