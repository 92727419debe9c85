import csv
from pathlib import Path

import pytest
from bistrolake.storage.scratch import (
    SHUFFLE_CLEANUP_CONF,
    checkpoint,
    materialize,
    scratch_cleanup,
    get_checkpoint_dir,
)
from tests.support import make_df, collect_sorted

SCHEMA = "id int, value string"


def test_csv_export_round_trips(lake):
    text = ' Dijo "frío",\r\ny se fue '
    lake.export_csv(
        "notes", make_df(SCHEMA, [(1, text)]).coalesce(1), byte_order_mark=True
    )
    [path] = Path(lake.path("exports/notes")).glob("*.csv")
    assert path.read_bytes().startswith(b"\xef\xbb\xbfid,value")
    with path.open(encoding="utf-8-sig", newline="") as file:
        assert list(csv.DictReader(file)) == [{"id": "1", "value": text}]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert checkpoint_dir == spark.conf.get("spark.checkpoint.dir", checkpoint_dir)
    assert all(
        checkpoint_dir in file
        for file in materialize(make_df(SCHEMA, [(1, "a")])).inputFiles()
    )


def test_cleanup_removes_only_scratch_tables_created_in_its_context(spark):
    existing_df = materialize(make_df(SCHEMA, [(1, "a")]))
    with scratch_cleanup(spark):
        scratch_files = materialize(existing_df).inputFiles()
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scratch_files
    )
    assert collect_sorted(existing_df) == [(1, "a")]


def test_checkpoint_is_readable_after_shuffle_cleanup_and_restores_session_conf(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert collect_sorted(checkpoint(make_df(SCHEMA, [(1, "a")] * 2).distinct())) == [
        (1, "a")
    ]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
