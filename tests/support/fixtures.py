"""Shared pytest fixtures for the Spark session and test data directories."""

import inspect

import pytest

from feedworks.functions.tokens import Cipher
from feedworks.loads.loader import Loader
from feedworks.plans.defaults import SAMPLE_KEY
from feedworks.session import build_session, run_concurrently
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.lookups import Lookups
from tests.support.contacts import CONTACTS
from tests.support.odd_rows import write_empty_folder, write_edge_case_folder
from tests.support.tables import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={tmp_dir / 'derby.log'}",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("feedworks tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(sample_dir, odd_dir, empty_dir):
    """Run the requesting test three times: on the sample, edge-case and empty datasets."""
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


def pytest_pyfunc_call(pyfuncitem):
    """Run a ``data_dir`` test on all three datasets concurrently, since a single run leaves most cores idle."""
    test_kwargs = {
        name: pyfuncitem.funcargs[name]
        for name in inspect.signature(pyfuncitem.obj).parameters
    }
    if "data_dir" not in test_kwargs:
        return None

    def run_test(dataset_name, dataset_dir):
        try:
            pyfuncitem.obj(**{**test_kwargs, "data_dir": dataset_dir})
        except Exception as exc:
            exc.add_note(f"on the {dataset_name} tables")
            raise

    run_concurrently(test_kwargs["spark"], run_test, test_kwargs["data_dir"])
    return True


@pytest.fixture(scope="session")
def lookups(spark, sample_dir):
    return Lookups(spark, sample_dir)


@pytest.fixture(scope="session")
def cipher(spark):
    return Cipher(spark, SAMPLE_KEY)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def loader(warehouse, lookups, cipher):
    return Loader(warehouse, [CONTACTS], lookups, cipher)
