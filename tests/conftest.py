"""Shared fixtures: the test SparkSession and the shop datasets."""

import pytest

from tests.support.awkward_shop import write_edge_case_shop
from tests.support.one_by_one import ReferenceShop
from tillworks.session import build_session

# The tests run thousands of tiny stages, all too short to benefit from the optimizing JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Fail any test that runs an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "tables"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={tmp_dir}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def sliced_spark(spark):
    """Return a session with AQE partition coalescing disabled, so small inputs are partitioned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward(awkward_dir):
    return ReferenceShop(awkward_dir)
