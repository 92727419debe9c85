"""Registry of jobs that can be run from the command line."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("bistrolake.plans", "bistrolake.models", "bistrolake.streaming")
_USES_DIRECTIVE = "-- uses:"
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with signature ``(spark, data_dir, ...)`` as a job that can be run by name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def _read_sql_files() -> dict[str, str]:
    sql_dirs = [resources.files(package) / "sql" for package in JOB_PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def build_equivalent_sql() -> dict[str, str]:
    """Build an equivalent, self-contained DuckDB statement for each job that has a SQL definition.

    The definitions are in each job package's ``sql`` directory. A file declares its dependencies
    in a ``-- uses:`` line; they are prepended as common table expressions.
    """
    sql_by_name = _read_sql_files()

    def resolve_dependencies(name: str) -> list[str]:
        lines = [
            line.removeprefix(_USES_DIRECTIVE)
            for line in sql_by_name[name].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        direct_deps = " ".join(lines).replace(",", " ").split()
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in [*resolve_dependencies(direct_dep), direct_dep]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {
        name: build_statement(name) for name in get_all_jobs() if name in sql_by_name
    }
