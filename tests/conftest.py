import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.tables import make_edge_case_tables, make_null_tables, write_tables
from tillcast.session import build_session

# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[8]", conf)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Look up results by ``job`` and ``tables``. Selected cases run concurrently, as one job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    data_dirs = {
        case["tables"]: request.getfixturevalue(f"{case['tables']}_dir")
        for case in cases
    }

    def run_job(job, tables):
        return job(
            cluster_like_session if tables == "awkward" else spark, data_dirs[tables]
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (case["job"], case["tables"]): pool.submit(
                run_job, case["job"], case["tables"]
            )
            for case in cases
        }
        yield lambda job, tables: futures[job, tables].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("blank"), **make_null_tables())


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return the sample or edge-case data directory. Edge cases run with the cluster-like Spark configuration."""
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")
