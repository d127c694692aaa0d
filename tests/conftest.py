import pytest

from haulscope.session import build_session, using_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, get_sample_data_path, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalogue")),
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The C2 JIT compiler does not pay off for many tiny jobs; disabling it halves the work.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    with using_settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes the given rows for each table to a source directory."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
