"""Read the shop's Parquet tables with their declared schemas."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.schemas import TABLES, MissingTableError, SchemaError, get_ddl
from tillworks.session import configure_session
from tillworks.sources.files import HadoopFileSystem


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be a single file or a directory.

    Raise ``SchemaError`` for missing columns, which Spark would otherwise fill with nulls.
    """
    path = f"{folder}/{table}.parquet"
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        raise MissingTableError(f"{folder} has no {table}.parquet")
    df = configure_session(spark).read.schema(get_ddl(table)).parquet(path)
    missing_columns = TABLES[table].keys() - fs.parquet_columns(path)
    if missing_columns and df.inputFiles():
        # Partition columns are stored in directory names, not footers. Discovering them costs a Spark job.
        missing_columns -= {
            column.lower() for column in spark.read.parquet(path).columns
        }
        if missing_columns:
            raise SchemaError(f"{path} lacks the columns {sorted(missing_columns)}")
    return df.select(*TABLES[table])


def get_max_id(df: DataFrame) -> int | None:
    """Return the maximum ``id``, or None if the DataFrame is empty."""
    return df.agg(F.max("id")).first()[0]


class Shop:
    """Expose the shop's tables as lazily loaded attributes, such as ``shop.products``."""

    def __init__(
        self,
        read_fn: Callable[[str], DataFrame],
        last_id_fn: Callable[[str], int] | None = None,
    ):
        self._read = read_fn
        self._last_id = last_id_fn

    @classmethod
    def of(cls, **tables: DataFrame) -> "Shop":
        """Create a shop from existing DataFrames."""
        return cls(tables.__getitem__)

    def replacing(self, **overrides: DataFrame) -> "Shop":
        """Return a copy of this shop with the given tables overridden."""
        return Shop(
            lambda table: (
                overrides[table] if table in overrides else getattr(self, table)
            )
        )

    def last_id(self, table: str) -> int:
        """Return the maximum id in a table, or 0 if it is empty. New ids start after this value."""
        return (
            self._last_id(table)
            if self._last_id
            else get_max_id(getattr(self, table)) or 0
        )

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise AttributeError(table)
        df = self._read(table)
        setattr(self, table, df)
        return df
