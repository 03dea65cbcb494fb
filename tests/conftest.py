import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from palitan.clock import override_today
from palitan.operators import lookup
from palitan.session import build_session
from palitan.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import DuckDbRunner
from tests.support.rows import REPORT_DATE

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.001,{EDGE_CASE_DATASET}",
        help=f"folders of TEST_DATA_DIR to run the plans on; '{EDGE_CASE_DATASET}' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(autouse=True)
def fixed_day():
    override_today(REPORT_DATE)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    session = build_session(
        "palitan-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(EDGE_CASE_DATASET))
    write_edge_case_tables(folder)
    return folder


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def sql(data_dir):
    return DuckDbRunner(data_dir)


@pytest.fixture(scope="session")
def started_plans():
    return {}


@pytest.fixture
def result_of(request, spark, started_plans):
    """Return a function that fetches the result of this test's ``plan`` as an Arrow table.

    Single-threaded query planning dominates on small tables, so a test's first case runs the plans
    for all its selected cases concurrently. Each failure is still raised in its own case.
    """

    def get_result(plan, folder):
        cache_key = (request.function, folder)
        if cache_key not in started_plans:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            plans = dict.fromkeys(case.callspec.params["plan"] for case in cases)
            with ThreadPoolExecutor(4) as pool:
                started_plans[cache_key] = {
                    p: pool.submit(_collect_plan_as_arrow, p, spark, folder)
                    for p in plans
                }
        return started_plans[cache_key][plan].result()

    return get_result


def _collect_plan_as_arrow(plan, spark, folder):
    return plan(spark, folder).toArrow()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
