"""JDBC access to the shop and user databases."""

import math
import re
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.schemas import TABLES, SchemaError, get_key_column
from tillworks.session import materialize

SHOP_SETTINGS = "spark.tillworks.database."
USERS_SETTINGS = "spark.tillworks.usersDatabase."
SHOP_TABLES = (
    "categories",
    "product_categories",
    "products",
    "order_lines",
    "shop_orders",
)

# Source column types accepted for each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int", "bigint"},
    "decimal": {"decimal", "float", "double"},
    "string": {"string"},
    "timestamp_ntz": {"timestamp_ntz"},
}
_HISTOGRAM_BINS = 256
_TEXT_HISTOGRAM_BINS = 4096
_TEXT_PREFIX_LENGTHS = (1, 2, 3, 4, 6, 8, 10, 12, 16, 24, 32)


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection options, such as credentials.

    ``names`` maps logical table and column names, except ``id``, to their database names where they differ.
    """

    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    names: dict[str, str] = field(default_factory=dict)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, url: str | None = None, prefix: str = SHOP_SETTINGS
    ) -> "Database":
        """Load ``url``, ``connections``, ``name.<logical_name>`` and JDBC options from the settings under ``prefix``."""
        settings = _extract_prefixed_settings(prefix, spark.conf.getAll)
        configured_url = settings.pop("url", None)
        connections = int(settings.pop("connections", cls.connections))
        if not (url or configured_url):
            raise ValueError(f"Set {prefix}url to the JDBC address of the database.")
        options = {
            key: value for key, value in settings.items() if not key.startswith("name.")
        }
        return cls(
            url or configured_url,
            options,
            _extract_prefixed_settings("name.", settings),
            connections,
        )

    def read(
        self, spark: SparkSession, table: str, from_id: int | None = None
    ) -> DataFrame:
        """Read a table, optionally starting at ``from_id``, in key-range partitions of roughly equal size.

        The ranges cover all keys and do not overlap, so each row is read exactly once. Each partition
        uses its own transaction, so the snapshot is consistent only if there are no concurrent writes.
        """
        base_filter = "1 = 1" if from_id is None else f"id >= {from_id:d}"
        db_table = self.name(table)
        key = self.name(get_key_column(table))
        bounds = (
            self._id_cuts(spark, db_table, base_filter)
            if key == "id"
            else self._text_cuts(spark, db_table, key)
        )
        lower_filters = [base_filter, *(f"{key} >= {bound}" for bound in bounds)]
        upper_filters = [*(f"{key} < {bound}" for bound in bounds), "1 = 1"]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_filters, upper_filters)
        ]
        rows = spark.read.jdbc(
            self.url, db_table, predicates=predicates, properties=self._properties
        )

        actual_types = {
            column.lower(): dtype.split("(")[0] for column, dtype in rows.dtypes
        }
        for column, expected_type in TABLES[table].items():
            dtype = actual_types.get(self.name(column).lower(), "missing")
            if dtype not in _COMPATIBLE_TYPES[expected_type.split("(")[0]]:
                raise SchemaError(
                    f"{table}.{column} should be {expected_type} but is {dtype}"
                )
        return rows.select(
            *(
                col(self.name(name)).cast(dtype).alias(name)
                for name, dtype in TABLES[table].items()
            )
        )

    def append_missing(self, rows: DataFrame, table: str, witness: str) -> None:
        """Idempotently insert the ``rows`` missing from the table, so that a rerun completes an interrupted run.

        A row counts as already inserted if its id and ``witness`` column match; other columns may have
        been updated since. If another writer has used the id for a different row, the job fails.

        Each task inserts in one transaction. If its executor is lost just after the commit, the
        retried task hits a primary key violation; the insert is then retried for the remaining rows.
        """
        rows = rows.select(*TABLES[table])
        min_id = rows.agg(F.min("id")).first()[0]
        previous_missing_count = math.inf
        while min_id is not None:
            existing = self.read(rows.sparkSession, table, min_id)
            missing = materialize(rows.join(existing, ["id", witness], "left_anti"))
            # Each connection inserts its own primary key range in sorted order.
            sorted_rows = missing.repartitionByRange(
                self.connections, "id"
            ).sortWithinPartitions("id")
            try:
                self.insert(sorted_rows, table)
                return
            except Py4JJavaError:
                if (missing_count := missing.count()) >= previous_missing_count:
                    raise
                previous_missing_count = missing_count

    def insert(self, rows: DataFrame, table: str) -> None:
        """Insert ``rows`` using one transaction per partition."""
        rows.withColumnsRenamed(self.names).write.jdbc(
            self.url, self.name(table), "append", self._properties
        )

    def connect(self, spark: SparkSession) -> JavaObject:
        """Open a JDBC connection on the driver, using the same connection factory as Spark tasks."""
        sql = spark._jvm.org.apache.spark.sql
        settings = spark._jvm.PythonUtils.toScalaMap(self._properties)
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "any_table", settings
        )
        return (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def name(self, logical_name: str) -> str:
        """Resolve a logical table or column name to its name in the database."""
        return self.names.get(logical_name, logical_name)

    @property
    def _properties(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.options,
        }

    def _id_cuts(self, spark: SparkSession, table: str, base_filter: str) -> list[int]:
        """Return id bounds that partition the rows evenly. Ids have gaps, so a fixed stride would cause skew."""

        def query_bins(
            condition: str, group_by: str = ""
        ) -> list[tuple[int, int, int]]:
            sql = f"SELECT MIN(id) AS low, MAX(id) AS high, COUNT(*) AS n FROM {table} WHERE {condition} {group_by}"
            rows = spark.read.jdbc(
                self.url, f"({sql}) cells", properties=self._properties
            ).collect()
            return sorted(tuple(map(int, row)) for row in rows if row[2])

        pending_bins, histogram = query_bins(base_filter), []
        target_size = math.ceil(
            sum(size for _, _, size in pending_bins) / self.connections
        )
        while pending_bins:
            low, high, size = pending_bins.pop()
            if size <= target_size or low == high:
                histogram.append((low, size))
            else:
                bin_width = (high - low) // _HISTOGRAM_BINS + 1
                pending_bins += query_bins(
                    f"id BETWEEN {low} AND {high}",
                    f"GROUP BY id - MOD(id, {bin_width})",
                )
        return _compute_partition_bounds(sorted(histogram), target_size)

    def _text_cuts(self, spark: SparkSession, table: str, key: str) -> list[str]:
        """Return quoted prefixes of a string key that partition the rows evenly, in database collation order.

        The prefix length grows until no bin exceeds the target partition size, or the bin limit is reached.
        """
        histogram, target_size = [], 1
        with closing(self.connect(spark)) as connection:
            statement = connection.createStatement()
            statement.setMaxRows(_TEXT_HISTOGRAM_BINS)
            for prefix_length in _TEXT_PREFIX_LENGTHS:
                prefix_expr = f"CASE WHEN LENGTH({key}) > {prefix_length} THEN SUBSTR({key}, 1, {prefix_length}) ELSE {key} END"
                result_set = statement.executeQuery(
                    f"SELECT cell, COUNT(*) FROM (SELECT {prefix_expr} AS cell FROM {table}) t GROUP BY cell ORDER BY cell"
                )
                bins = [
                    (result_set.getString(1), result_set.getLong(2))
                    for _ in iter(result_set.next, False)
                ]
                if len(bins) == _TEXT_HISTOGRAM_BINS and histogram:
                    break
                histogram, target_size = bins, math.ceil(
                    sum(size for _, size in bins) / self.connections
                )
                if all(size <= target_size for _, size in bins):
                    break
        # Escaping of other characters varies by database. Skipping a bound only merges two adjacent partitions.
        return [
            f"'{bound}'"
            for bound in _compute_partition_bounds(histogram, target_size)
            if re.fullmatch(r"[\w@.+-]+", bound)
        ]


def _compute_partition_bounds(histogram: list[tuple], target_size: int) -> list:
    """Return the bounds that split sorted (start, size) bins into partitions of about ``target_size`` rows."""
    partition_starts, cumulative_size = {}, 0
    for start, size in histogram:
        partition_starts.setdefault(cumulative_size // target_size, start)
        cumulative_size += size
    return list(partition_starts.values())[1:]


def _extract_prefixed_settings(prefix: str, settings: dict[str, str]) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }
