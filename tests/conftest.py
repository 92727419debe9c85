import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from bistrolake.operators.skew import MAX_GROUP_ROWS
from bistrolake.registry import get_all_jobs
from bistrolake.session import build_session
from bistrolake.storage.lake import Lake
from tests.support import JobResult


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "job(name): the job whose run the outcome fixture gives"
    )


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def pool():
    """Provide a thread pool to run jobs concurrently, since one job on small tables leaves most cores idle."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def started_jobs(
    request, spark, medium_dir, pool, tmp_path_factory
) -> dict[str, Future]:
    output_root = tmp_path_factory.mktemp("jobs")

    def run_job(name: str) -> JobResult:
        lake = Lake(spark, str(output_root / name))
        return JobResult(jobs[name](spark, medium_dir, lake.root).toPandas(), lake)

    jobs = get_all_jobs()
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(
        marker.args[0] for item in module_tests for marker in item.iter_markers("job")
    )
    return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture
def outcome(request, started_jobs) -> JobResult:
    """Return the rows and output lake of the job named by the test's ``job`` marker, run on the medium dataset."""
    return started_jobs[request.node.get_closest_marker("job").args[0]].result()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["groups fit in a task", "hot groups are split"])
def either_route(request, spark):
    """Run a test twice: with the default group size limit, and with one low enough to trigger skew handling."""
    if request.param == "hot groups are split":
        spark.conf.set(MAX_GROUP_ROWS, "5")
    yield
    spark.conf.unset(MAX_GROUP_ROWS)
