"""Run a job by name: ``python -m bistrolake gold_daily_master --data <folder> --output <folder>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import SparkSession

from bistrolake.errors import InvalidInputError
from bistrolake.registry import Job, get_all_jobs
from bistrolake.session import build_session
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import scratch_cleanup


def parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into job keyword arguments: strings as is, dates as ISO 8601, the rest as JSON."""
    job_parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    parsers = {datetime: datetime.fromisoformat, date: date.fromisoformat, str: str}
    parameters = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in job_parameters:
            raise InvalidInputError(
                f"{job.__name__} takes {list(job_parameters)}, but not '{name}'"
            )
        annotation = job_parameters[name].annotation
        value_type = (
            get_args(annotation)[0]
            if type(None) in get_args(annotation)
            else annotation
        )
        parameters[name] = parsers.get(value_type, json.loads)(raw_value)
    return parameters


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List the jobs (by default, all registered ones), or run one and show the first rows of its result."""
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="bistrolake", description="Run a job, or list them all when none is named."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="job")
    parser.add_argument("--data", help="the folder of input tables")
    parser.add_argument(
        "--output", help="the folder for tables, reports, models and results/<job>"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.data is None:
        parser.error("--data is required to run a job")
    job = jobs[args.job]
    try:
        parameters = parse_parameters(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        parameters["output_dir"] = args.output
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_cleanup(spark):
        result = job(spark, args.data, **parameters)
        if args.output:
            result = Lake(spark, args.output).write(f"results/{args.job}", result)
        result.show()


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("bistrolake").setLevel(logging.INFO)
    main()
