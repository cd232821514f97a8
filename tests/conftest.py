import os

import pytest

from gondola.plans.run import Run
from gondola.queries.workspace import RUN_TIME
from gondola.session import build_session
from gondola.sources.warehouse import Warehouse
from tests import awkward, building


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return building.write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return building.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(warehouse):
    return Run(warehouse, RUN_TIME)
