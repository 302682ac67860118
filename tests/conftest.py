import os
from typing import NamedTuple

import pytest

from tests.awkward import write_edge_case_tables
from tests.builders import deliver
from viewtide import Warehouse, build_session


class WorkloadMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


@pytest.fixture(scope="session")
def spark():
    """Provide a shared SparkSession. Its time zone is far from UTC to expose time zone bugs."""
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a predefined query on input tables given as lists of rows."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            deliver(tmp_path, name, rows)
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def work_of(spark):
    """Return a function that runs an action and reports its input and shuffle record counts."""
    sc = spark.sparkContext

    def measure_workload(action) -> WorkloadMetrics:
        scheduler = sc._jsc.sc().dagScheduler()
        status_store = sc._jsc.sc().statusStore()
        first_job_id = scheduler.numTotalJobs()
        action()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, range(first_job_id, scheduler.numTotalJobs())
        )
        stages = [
            status_store.lastStageAttempt(n)
            for n in {n for job in jobs for n in job.stageIds}
        ]
        return WorkloadMetrics(
            sum(stage.inputRecords() for stage in stages),
            sum(stage.shuffleWriteRecords() for stage in stages),
        )

    return measure_workload


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
