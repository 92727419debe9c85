"""Tests for periods, holidays, events and drivers, using small tables with hand-computed expected results."""

from datetime import date

from bistrolake.plans import daily, local_calendar, periods, reservations
from tests.support import write_input_tables, make_df, collect_sorted

PERIODS_SCHEMA = "venue_id bigint, report_start date, report_end date"
DAYS_SCHEMA = "venue_id bigint, service_date date"


def june(day: int | None) -> date | None:
    """Return the given day of June 2026, or None if ``day`` is None. June 1 is a Monday."""
    return day and date(2026, 6, day)


def entry(
    entry_id: int,
    start_day: int,
    end_day: int | None = None,
    kind: str = "event",
    **overrides,
) -> dict:
    dates = {"start_date": june(start_day), "end_date": june(end_day)}
    return {
        "entry_id": entry_id,
        "venue_id": 1,
        "kind": kind,
        "title": "Fiesta",
        **dates,
        **overrides,
    }


def test_assigns_earliest_matching_period_or_extrapolated_week():
    known_periods = make_df(
        PERIODS_SCHEMA,
        [
            (1, june(start), june(end))
            for start, end in [(2, 8), (2, 5), (4, 9), (12, 14)]
        ],
    )
    dates = make_df(
        DAYS_SCHEMA,
        [*((1, june(day)) for day in (1, 5, 8, 9, 10, 14, 15, 21, 22)), (2, june(5))],
    )
    result = periods.assign_periods(dates, "service_date", known_periods)
    assert collect_sorted(
        result,
        "venue_id",
        "day(service_date)",
        "day(period_start)",
        "day(period_end)",
        "period_kind",
    ) == [
        (1, 1, None, None, "none"),
        (1, 5, 2, 5, "known"),
        (1, 8, 2, 8, "known"),
        (1, 9, 4, 9, "known"),
        (1, 10, None, None, "none"),
        (1, 14, 12, 14, "known"),
        (1, 15, 15, 21, "future"),
        (1, 21, 15, 21, "future"),
        (1, 22, 22, 28, "future"),
        (2, 5, None, None, "none"),
    ]


def test_weekly_context_counts_all_events():
    weeks = [
        {"venue_id": 1, "report_start": june(start), "report_end": june(end)}
        for start, end in [(8, 14), (22, 28), (15, 19)]
    ]
    calendar = [
        entry(1, 7, 9, intensity=3),
        entry(2, 9, intensity=-1),
        entry(3, 14, 16),
        entry(4, 12, 11, intensity=4),
    ]
    calendar += [
        entry(5, 10, proximity="baja"),
        entry(6, 8, kind="holiday"),
        entry(7, 8, kind="holiday"),
    ]
    context = periods.build_weekly_calendar_context(
        make_df("article_sales", weeks * 2), make_df("local_calendar", calendar)
    )
    assert collect_sorted(context.drop("venue_id", "week_sin")) == [
        (june(8), 1, 3, 3, 4 / 7, 2, 4 / 3, 3, 24, -0.970941817),
        (june(22), 0, 0, 0, 0, 0, 0, 0, 26, -1),
    ]


def test_overlapping_periods_share_days_and_empty_period_has_only_counts():
    rows = [
        (1, date(2026, 5, 31), True, 2.0, 10.0),
        (1, june(1), False, 3.0, None),
        (2, june(1), True, 9.0, 9.0),
    ]
    days = make_df(
        f"{DAYS_SCHEMA}, is_holiday boolean, precipitation_mm double, temperature_mean double",
        rows,
    )
    report_periods = make_df(
        PERIODS_SCHEMA,
        [
            (1, date(2026, 5, 31), june(5)),
            (1, june(1), june(1)),
            (1, june(8), june(14)),
        ],
    )
    drivers = (
        "covered_days",
        "main_month",
        "holiday_days",
        "precipitation_mm",
        "temperature_mean",
    )
    assert collect_sorted(
        periods.aggregate_by_period(report_periods, daily.with_weekday(days), drivers),
        "period_days",
        *drivers,
    ) == [
        (1, 1, 6, 0, 3, None),
        (6, 2, 5, 1, 5, 10),
        (7, 0, None, 0, None, None),
    ]


def test_advance_bookings_filter_by_lead_time_regardless_of_status():
    bookings = [
        (9, 20, "a"),
        (9, 20, "a"),
        (4, 21, None),
        (6, None, "b"),
        (10, 50, "same day"),
        (None, 50, "undated"),
    ]
    base_row = {"venue_id": 1, "reservation_date": june(10), "status": "No show"}
    rows = [
        base_row | {"created_date": june(day), "people": people, "reference_code": code}
        for day, people, code in bookings
    ]
    days_df = make_df(DAYS_SCHEMA, [(1, june(10)), (1, june(11))])
    reservations_df = make_df("reservations", rows)
    assert [
        row[2:]
        for row in collect_sorted(
            reservations.with_advance_bookings(days_df, reservations_df)
        )
    ] == [(3, 61, 1, 3), (0, 0, 0, None)]
    assert collect_sorted(
        reservations.with_advance_bookings(days_df, reservations_df, horizon=6)
    )[0][2:] == (0, 21, 1, 6)


def test_event_screening_uses_exact_matches(spark, tmp_path, lake):
    calendar = [
        entry(
            1,
            1,
            title="Feria de Lumin",
            category="evento_deportivo_tv",
            proximity="baja",
        ),
        entry(2, 2, title="Feria de Lumin"),
        entry(3, 3, title="feria de Lumin", proximity="baja "),
        entry(4, 5, 4),
        entry(5, 1, kind="holiday", title="Feria de Lumin"),
    ]
    tickets = [(1, "T", june(day), 1.0) for day in (1, 2, 3)]
    data_dir = write_input_tables(
        tmp_path,
        local_calendar=calendar,
        tickets=tickets,
        reservations=[],
        weather_days=[],
    )
    screened = local_calendar.event_relevance_screening(spark, data_dir, lake.root)
    assert collect_sorted(
        screened, "entry_id", "excluded_by", "is_kept", "is_reversed"
    ) == [
        (1, ["category", "title", "proximity"], False, False),
        (2, ["title"], False, False),
        (3, [], True, False),
        (4, [], True, True),
    ]
    assert collect_sorted(lake.read("silver/events"), "entry_id") == [(3,), (4,)]
    assert collect_sorted(lake.read("reports/event_screening")) == [(1, 4, 2, 2)]
    for titles, expected_days in (((), [(2,), (3,)]), (["Feria de Lumin"], [(3,)])):
        assert (
            collect_sorted(
                local_calendar.silver_event_days(
                    spark, data_dir, excluded_titles=titles
                ),
                "day(event_date)",
            )
            == expected_days
        )
        daily_master = daily.gold_daily_master(spark, data_dir, excluded_titles=titles)
        assert (
            collect_sorted(daily_master.filter("has_event"), "day(service_date)")
            == expected_days
        )
