"""Shared fixtures for the Spark session and the sample table directories."""

import os
from pathlib import Path

import pytest

from hearthline.session import create_local_session
from tests.harsh import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,harsh",
        help="folders under TEST_DATA_DIR to check the queries on; 'harsh' is built by the tests",
    )


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, memory="3g")
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with DST to catch code that treats naive plant timestamps as zone-aware.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def tables(request, data_root, tiny, tmp_path_factory):
    """Return the dataset directory, parametrized over the names in ``--tables``."""
    if request.param != "harsh":
        return str(data_root / request.param)
    output_dir = tmp_path_factory.mktemp("harsh")
    write_edge_case_tables(tiny, output_dir)
    return str(output_dir)
