from datetime import date
from pathlib import Path

import pytest

from bistrolake.__main__ import main
from bistrolake.registry import get_all_jobs
from tests.support import collect_sorted


def test_lists_every_job_with_description(capsys):
    main([])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(get_all_jobs())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_all_jobs() if f".{name}`" not in job_docs] == []


def test_job_runs_with_parameters_and_writes_result(small_dir, lake):
    parameters = ["--set", "bucket=year", "--set", "first=2026-03-01"]
    main(["revenue_history", "--data", small_dir, "--output", lake.root, *parameters])
    assert set(
        collect_sorted(lake.read("results/revenue_history"), "bucket_start")
    ) == {(date(2026, 1, 1),)}


def test_unknown_parameter_is_reported_in_error(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["revenue_history", "--data", small_dir, "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
