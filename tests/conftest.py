import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_sources
from wagebasket.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def run_ahead(request):
    """Run the Spark jobs for a test's selected cases concurrently and return a future per case.

    Jobs on tiny tables are dominated by query planning, which is single-threaded.
    """

    def run_cases(test_func, job):
        cases = [item for item in request.session.items if item.function is test_func]
        with ThreadPoolExecutor(6) as pool:
            return {case: pool.submit(job, **case.callspec.params) for case in cases}

    return run_cases
