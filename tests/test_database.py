"""Tests for the database jobs, using an in-memory Derby database embedded in the Spark JVM."""

import uuid
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from tests.support.tables import assert_same_rows, to_tuples
from tillworks.schemas import TABLES, TOTAL_TYPE, SchemaError
from tillworks.sources.database import Database
from tillworks.sources.tables import read_table

DERBY_TYPES = {
    "string": "VARCHAR(1000)",
    "timestamp_ntz": "TIMESTAMP",
    TOTAL_TYPE: "DECIMAL(31,6)",
}


class DerbyDatabase:
    """A fresh in-memory Derby database and a Spark session configured to use it."""

    def __init__(self, spark):
        self.url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
        self.spark = spark.newSession()
        self.spark.conf.set("spark.tillworks.database.url", self.url)
        self.spark.conf.set("spark.tillworks.database.connections", "4")
        self.spark.conf.set("spark.tillworks.usersDatabase.url", self.url)
        self.execute = (
            spark._jvm.java.sql.DriverManager.getConnection(self.url)
            .createStatement()
            .execute
        )

    def create(self, table, df):
        columns = ", ".join(
            f"{name} {DERBY_TYPES.get(dtype, dtype)}"
            for name, dtype in TABLES[table].items()
        )
        self.execute(
            f"CREATE TABLE {table} ({columns}{', PRIMARY KEY (id)' * ('id' in TABLES[table])})"
        )
        df.write.jdbc(self.url, table, "append")

    def load(self, folder, *tables):
        for table in tables:
            self.create(table, read_table(self.spark, folder, table))


@pytest.fixture
def derby(spark):
    return DerbyDatabase(spark)


@pytest.mark.parametrize("connections", [1, 7])
def test_read_partitions_are_balanced_with_skewed_ids(derby, connections):
    ids = [-(2**63) + 1, *range(-20, 2000), *range(2**40, 2**40 + 80), 2**63 - 1]
    derby.create(
        "categories",
        derby.spark.createDataFrame(
            [(key, "x") for key in ids], "id bigint, name string"
        ),
    )
    df = Database(derby.url, connections=connections).read(derby.spark, "categories")
    assert sorted(row.id for row in df.collect()) == ids
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == connections
        and max(partition_sizes) < 2 * len(ids) / connections
    )


def test_read_rejects_schema_mismatch(derby):
    derby.execute("CREATE TABLE products (id INT, name VARCHAR(9), price VARCHAR(9))")
    with pytest.raises(SchemaError, match="products.price"):
        Database(derby.url).read(derby.spark, "products")


def test_narrower_database_types_are_widened(derby):
    derby.execute("CREATE TABLE products (id INT, name VARCHAR(9), price REAL)")
    derby.execute("INSERT INTO products VALUES (1, 'Lamp', 27.34)")
    assert to_tuples(Database(derby.url).read(derby.spark, "products")) == [
        (1, "Lamp", Decimal("27.34"))
    ]


def test_append_is_idempotent_when_committed_task_is_retried(derby, monkeypatch):
    df = derby.spark.range(1, 101).selectExpr("id", "'x' AS name")
    derby.create("categories", df.limit(0))
    original_jdbc = DataFrameWriter.jdbc
    unacknowledged_inserts = ["INSERT INTO categories VALUES (50, 'x')"]

    def write_after_unacknowledged_commit(*args):
        while unacknowledged_inserts:
            derby.execute(unacknowledged_inserts.pop())
        original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_after_unacknowledged_commit)
    Database(derby.url).append_missing(df, "categories", witness="name")
    assert_same_rows(Database(derby.url).read(derby.spark, "categories"), df)


def test_append_fails_on_primary_key_conflict_with_another_writer(derby):
    derby.create(
        "categories",
        derby.spark.createDataFrame([(1, "Theirs")], "id bigint, name string"),
    )
    conflicting_df = derby.spark.createDataFrame(
        [(1, "Ours")], "id bigint, name string"
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        Database(derby.url).append_missing(conflicting_df, "categories", witness="name")
