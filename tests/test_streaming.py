"""Tests that streaming results match an in-order replay despite late files, duplicate delivery and restarts."""

import random
from datetime import date, datetime, timedelta

import pytest

from bistrolake.registry import build_equivalent_sql
from bistrolake.streaming import bookings, revenue
from tests.support import write_input_tables, collect_sorted

VALID_DAYS = ["2026-07-01", "2026-07-02", "2026-07-03"]


@pytest.fixture(scope="module")
def log() -> list[dict]:
    """Generate a synthetic booking change log with invalid, duplicate and out-of-order events."""
    rng = random.Random(4)
    changes = [
        {
            "change_id": change_id,
            "booking_id": rng.choice([0, rng.randrange(40), rng.randrange(40)]),
            "venue_id": rng.choice([1, 2]),
            "changed_at": datetime(2026, 6, 30)
            + timedelta(minutes=30 * rng.randrange(12)),
            "change_type": rng.choice(
                ["create", "create", "update", "update", "cancel", "merge"]
            ),
            "booking_date": rng.choice([*VALID_DAYS, None, None, "2026-02-30"]),
            "booking_time": rng.choice([None, None, "21:00"]),
            "people": rng.choice([None, None, 0, 2, 4, 6]),
            "guest_name": rng.choice([None, None, f"Invitado {change_id}"]),
            "status": rng.choice([None, None, None, "confirmada", "Confirmada"]),
            "notes": rng.choice([None, None, ""]),
        }
        for change_id in range(400)
    ]
    changes += rng.sample(changes, 80)
    rng.shuffle(changes)
    return changes


def replay_change_log(changes: list[dict]) -> tuple[dict[int, dict], set[int]]:
    state, rejected_ids = {}, set()
    for change in sorted(
        {c["change_id"]: c for c in changes}.values(),
        key=lambda c: (c["changed_at"], c["change_id"]),
    ):
        payload = {
            field: change[field]
            for field in bookings.BOOKING_FIELDS
            if change[field] is not None
        }
        is_valid = (
            payload.get("people", 1) > 0
            and payload.get("booking_date", VALID_DAYS[0]) in VALID_DAYS
        )
        booking = state.get(change["booking_id"])
        kind = change["change_type"]
        changed_at = change["changed_at"]
        if (
            kind == "create"
            and not booking
            and is_valid
            and {"people", "booking_date"} <= set(payload)
        ):
            state[change["booking_id"]] = change | {
                "status": "pendiente",
                "created_at": changed_at,
                "updated_at": changed_at,
            }
        elif (
            kind == "update"
            and booking
            and payload
            and is_valid
            and payload.get("status", "pendiente") in bookings.STATUSES
        ):
            booking.update(payload, updated_at=changed_at)
        elif kind == "cancel" and booking:
            booking.update(status="cancelada", updated_at=changed_at)
        else:
            rejected_ids.add(change["change_id"])
    return state, rejected_ids


def make_change(change_id: int, booking_id: int, kind: str, **fields) -> dict:
    """Build a change event whose timestamp increases with `change_id`."""
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2026, 6, 30) + timedelta(minutes=change_id),
    }
    return {
        **metadata,
        "booking_id": booking_id,
        "venue_id": 1,
        "change_type": kind,
        **fields,
    }


def test_late_create_updates_rejections_only_for_affected_booking(
    spark, tmp_path, lake
):
    def ingest_and_get_rejections(*changes: dict) -> dict[int, str]:
        rejected_df = bookings.booking_rejected_changes(
            spark, write_input_tables(tmp_path, booking_log=changes), lake.root
        )
        return dict(collect_sorted(rejected_df, "change_id", "reason"))

    valid_fields = {"booking_date": "2026-07-01", "people": 2}
    first_batch = [
        make_change(2, 1, "cancel"),
        make_change(3, 1, "create", people=0),
        make_change(4, 1, "create", **valid_fields),
        make_change(5, 1, "update", status="", people=0),
        make_change(6, 1, "update"),
        make_change(7, 2, "merge"),
        make_change(8, 2, "update", booking_date=""),
        make_change(9, 2, "update", notes=""),
    ]
    unchanged_rejections = {
        5: "invalid_status",
        6: "no_fields",
        7: "unknown_type",
        8: "invalid_date",
        9: "unknown_booking",
    }
    assert (
        ingest_and_get_rejections(*first_batch)
        == {2: "unknown_booking", 3: "invalid_people"} | unchanged_rejections
    )
    assert (
        ingest_and_get_rejections(
            make_change(1, 1, "create", **valid_fields), first_batch[4]
        )
        == {
            3: "duplicate_create",
            4: "duplicate_create",
        }
        | unchanged_rejections
    )
    assert collect_sorted(
        spark.read.parquet(lake.path("errors/booking_changes/changes/1")), "change_id"
    ) == [(2,), (3,), (4,)]


def test_day_sheet_sorts_times_lexicographically_with_nulls_first(
    spark, tmp_path, lake
):
    times = ["9:00", "21:00", None, "21:00", "13:00", "14:00"]
    changes = [
        make_change(
            n, n, "create", booking_date="2026-07-01", people=n, booking_time=time
        )
        for n, time in enumerate(times, 1)
    ]
    data_dir = write_input_tables(
        tmp_path,
        booking_log=[
            *changes,
            make_change(7, 5, "cancel"),
            make_change(8, 6, "update", booking_date="2026-07-02"),
        ],
    )
    columns = [
        "day(booking_date)",
        "sheet_position",
        "booking_id",
        "day_bookings",
        "day_guests",
    ]
    expected = [
        *(
            (1, position, booking_id, 4, 10)
            for position, booking_id in enumerate([3, 2, 4, 1], 1)
        ),
        (2, 1, 6, 1, 6),
    ]
    assert (
        collect_sorted(bookings.booking_day_sheet(spark, data_dir, lake.root), *columns)
        == expected
    )
    assert (
        bookings.booking_day_sheet(
            spark, data_dir, lake.root, [1], include_cancelled=True
        ).count()
        == 6
    )
    assert bookings.booking_day_sheet(spark, data_dir, lake.root, [2]).isEmpty()


def test_day_totals_drop_days_with_no_remaining_bookings(spark, tmp_path, lake):
    for change_id, (kind, day) in enumerate(
        [("create", "2026-07-01"), ("update", "2026-07-02")]
    ):
        change = (change_id, 1, 1, datetime(2026, 6, 30, change_id), kind, day, None, 2)
        totals_df = bookings.stream_booking_day_totals(
            spark, write_input_tables(tmp_path, booking_log=[change]), lake.root
        )
        assert collect_sorted(totals_df) == [(1, date.fromisoformat(day), 1, 2, 1)]
