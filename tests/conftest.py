import pytest

from tablewarden import Dataset, build_session
from tests import awkward
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Return a session with auto-broadcast disabled so jobs take their large-input code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    return awkward.write_tables(
        awkward.tables(), sample_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    tables = {name: [] for name in awkward.tables()}
    return awkward.write_tables(tables, sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset.open(spark, str(tmp_path / "dataset"))
