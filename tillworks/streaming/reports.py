"""Streaming queries that incrementally update the shop owner's reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators import reports
from tillworks.plans.reports import category_document, refresh_changes
from tillworks.sources.changes import Changes, Replace
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.runner import (
    StreamSetup,
    rows_of,
    start,
    watch,
    watch_together,
)


def product_statistics_stream(
    spark: SparkSession, config: StreamSetup
) -> StreamingQuery:
    """Incrementally update ``product_totals``: new orders add waiting units, and deliveries move them to sold."""

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> Changes:
        return refresh_changes(
            warehouse,
            rows_of(batch, "order_requests"),
            rows_of(batch, "order_commands"),
        )

    return start(
        watch_together(spark, config, "order_requests", "order_commands"),
        config,
        process_batch,
    )


def category_ranking_stream(spark: SparkSession, config: StreamSetup) -> StreamingQuery:
    """Rank categories by cumulative order line quantity, overwriting the ranking after each micro-batch."""
    return start(watch(spark, config, "order_lines"), config, _recompute_ranking)


def _recompute_ranking(warehouse: Warehouse, lines: DataFrame) -> Changes:
    shop = warehouse.shop.replacing(order_lines=lines)
    units_df = reports.category_units(shop)
    if warehouse.has("category_ranking"):
        combined_df = units_df.unionByName(
            warehouse.read("category_ranking").select(*units_df.columns)
        )
        units_df = combined_df.groupBy("category_id").agg(
            F.sum("total_quantity").alias("total_quantity")
        )
    ranking_df = reports.ranked(
        reports.category_statistics(shop, units_df), "total_quantity"
    )
    return {"category_ranking": Replace(ranking_df)} | category_document(ranking_df)
