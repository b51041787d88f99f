"""Data quality jobs: snapshot integrity checks, reconciliations and request log compaction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.functions.money import cast_money_to_double
from tillworks.operators import quality
from tillworks.operators.accounts import AccountReplay
from tillworks.operators.catalog_import import CatalogImport
from tillworks.operators.intake import request_verdicts
from tillworks.operators.joins import union_by_name
from tillworks.operators.lifecycle import replay_log
from tillworks.schemas import LOGS, get_key_column
from tillworks.session import run_concurrently, materialize, new_scratch_folder
from tillworks.sources.changes import Replace
from tillworks.sources.files import HadoopFileSystem
from tillworks.sources.warehouse import Warehouse, open_shop


def shop_integrity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each key and value constraint, and quarantine their keys."""
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir).publish(
        {"integrity_violations": Replace(quality.integrity_violations(shop))}
    )
    return quality.summarize_integrity(shop, warehouse.read("integrity_violations"))


def escrow_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all mismatches between orders and their escrows."""
    mismatches = quality.find_escrow_mismatches(open_shop(spark, data_dir))
    return (
        Warehouse(spark, output_dir)
        .publish({"escrow_findings": Replace(mismatches)})
        .read("escrow_findings")
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's total from its lines and list the orders whose stored total differs."""
    return cast_money_to_double(
        quality.find_total_mismatches(open_shop(spark, data_dir))
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests of every kind by day and reason."""
    shop = open_shop(spark, data_dir)
    outcomes = run_concurrently(
        spark,
        lambda: CatalogImport(shop.catalog_uploads, shop).verdicts.withColumn(
            "kind", lit("upload")
        ),
        lambda: request_verdicts(shop.order_requests, shop.products).withColumn(
            "kind", lit("order")
        ),
        lambda: replay_log(shop).outcomes,
        lambda: AccountReplay(shop.account_requests, shop.accounts).outcomes,
    )
    return quality.rejection_summary(*outcomes)


def request_log_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the raw logs into deduplicated, date-partitioned tables; report duplicates and late arrivals.

    The output is laid out like any input folder, so other jobs can read it as ``requests_dir``.
    """
    shop, output_dir = open_shop(spark, data_dir), output_dir or new_scratch_folder(
        spark
    )
    daily_summaries = run_concurrently(
        spark,
        *(partial(_compact_log, getattr(shop, log), log, output_dir) for log in LOGS),
    )
    return union_by_name(*daily_summaries)


def _compact_log(raw: DataFrame, log: str, output_dir: str) -> DataFrame:
    """Append the rows missing from their date partition, so that a rerun completes an interrupted run."""
    spark = raw.sparkSession
    key = get_key_column(log)
    path = f"{output_dir}/{log}.parquet"
    deduplicated = materialize(quality.deduplicate_with_counts(raw))
    new_rows = deduplicated.drop("copies")
    if HadoopFileSystem(spark, path).exists(path):
        dates = [
            row.log_date for row in deduplicated.select("log_date").distinct().collect()
        ]
        existing = (
            spark.read.schema(f"{key} bigint, log_date date")
            .parquet(path)
            .where(col("log_date").isin(dates))
        )
        new_rows = new_rows.join(existing, key, "left_anti")
    # Rebalancing keeps the file count per date low, while splitting dates that are too large for one task.
    new_rows.hint("rebalance", "log_date").write.parquet(
        path, mode="append", partitionBy="log_date"
    )
    return quality.summarize_log_health(deduplicated).select(
        lit(log).alias("log_name"), "*"
    )
