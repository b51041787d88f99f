"""Jobs on full shop snapshots: change data capture and pseudonymization of deleted accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.operators.erasure import PERSONAL_TABLES, Erasure
from tillworks.operators.joins import union_by_name
from tillworks.operators.snapshots import table_changes
from tillworks.schemas import get_key_column
from tillworks.session import short_lived_intermediates
from tillworks.sources.changes import Replace
from tillworks.sources.database import SHOP_TABLES
from tillworks.sources.warehouse import Warehouse, open_shop

DATABASE_TABLES = (*SHOP_TABLES, "accounts")


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, later_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rows inserted, updated and deleted between two snapshots and return their keys.

    Each table's changed rows are written to ``<table>_changes`` with their values from the later snapshot.
    """
    old_snapshot = open_shop(spark, data_dir)
    new_snapshot = open_shop(spark, later_dir)
    changes = {
        f"{table}_changes": Replace(
            table_changes(
                getattr(old_snapshot, table),
                getattr(new_snapshot, table),
                get_key_column(table),
            )
        )
        for table in DATABASE_TABLES
    }
    warehouse = Warehouse(spark, output_dir).publish(changes)

    def read_changed_keys(table: str) -> DataFrame:
        row_key = col(get_key_column(table)).cast("string").alias("row_key")
        changed_rows = warehouse.read(f"{table}_changes")
        return changed_rows.select(
            lit(table).alias("table_name"), row_key, "change", "changed_columns"
        )

    return union_by_name(*map(read_changed_keys, DATABASE_TABLES))


def deleted_account_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the orders and logs with deleted accounts pseudonymized and return the changed rows.

    The email-to-pseudonym mapping is deleted as soon as the copies are written.
    """
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.reserve_for("erased copies")
    with short_lived_intermediates(spark):
        erasure = Erasure(shop)
        warehouse.publish(
            {
                table: Replace(erasure.copy_of(getattr(shop, table)))
                for table in PERSONAL_TABLES
            }
        )
    return erasure.changed_rows(
        {table: warehouse.read(table) for table in PERSONAL_TABLES}
    )
