import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_extract import write_empty_extract, write_edge_case_extract
from wardhouse import build_session
from wardhouse.jobs.catalog import JOBS
from wardhouse.operators.skew import HOT_KEY_ROWS_CONF
from wardhouse.scratch import materialize
from wardhouse.sources.tables import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session configured to expose time zone, partitioning and skew bugs.

    The time zone is far from UTC. Partition coalescing is disabled and the hot key threshold is
    low, so even small inputs span several partitions and exercise the skew handling code.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            HOT_KEY_ROWS_CONF: "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session configuration for one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark, any_dir):
    """Yield a function that returns the named job's result on ``any_dir``.

    Small jobs spend most of their time in query planning, so all jobs named in the ``job``
    parameter of the module's selected tests are submitted concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = [
        item.callspec.params.get("job") for item in tests if hasattr(item, "callspec")
    ]

    def run_job(name):
        return materialize(JOBS[name](spark, any_dir), name)

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {
        name: pool.submit(run_job, name)
        for name in dict.fromkeys(filter(None, job_names))
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)
