"""Approximate aggregations using fixed-size sketches, which each task builds before the shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tillworks.functions.columns import or_zero
from tillworks.functions.times import date_of, format_month, month_start
from tillworks.operators import catalog, reports
from tillworks.operators.joins import skew_join
from tillworks.sources.tables import Shop

# 2^15 registers give a standard error of about 0.6% in at most 32 KB per sketch.
HLL_PRECISION = 15
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the error in a product's count is below 0.025% of all order lines.
TRACKED_PRODUCTS = 10_000


def estimate_category_buyers(shop: Shop) -> DataFrame:
    """Estimate, for every category, the number of distinct customers who have received its products."""
    purchases = reports.delivered_lines(shop).select("product_id", _email_hash())
    estimate = hll_sketch_estimate(hll_sketch_agg("person", HLL_PRECISION)).alias(
        "buyers"
    )
    buyer_counts = (
        skew_join(purchases, catalog.get_distinct_links(shop), "product_id", "inner")
        .groupBy("category_id")
        .agg(estimate)
    )
    return (
        catalog.categories(shop)
        .join(buyer_counts, "category_id", "left")
        .select("category_id", "name", or_zero("buyers"))
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return the order count and approximate quantiles of order totals per month and status."""
    estimates = percentile_approx(
        col("price").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    monthly_stats = orders.groupBy(
        month_start("created_at").alias("month"), "status"
    ).agg(count("*").alias("order_count"), estimates.alias("estimates"))
    quantile_columns = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return monthly_stats.select(
        format_month("month").alias("order_month"),
        "status",
        "order_count",
        *quantile_columns,
    )


def estimate_best_sellers(
    order_lines: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the product ids whose estimated line count is at least ``min_share`` of all order lines."""
    k = min(int(1 / min_share) + 1, TRACKED_PRODUCTS)
    top_k = call_function(
        "approx_top_k", col("product_id"), lit(k), lit(TRACKED_PRODUCTS)
    )
    summary = order_lines.agg(top_k.alias("top"), count("*").alias("total_lines"))
    estimates = summary.select(
        inline("top").alias("product_id", "line_estimate"), "total_lines"
    )
    return estimates.where(col("line_estimate") >= min_share * col("total_lines"))


def build_daily_user_sketches(access_log: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of active users per token_role and activity_date."""
    return (
        access_log.dropna(subset=["email", "token_role"])
        .groupBy("token_role", date_of("ts").alias("activity_date"))
        .agg(hll_sketch_agg(_email_hash(), HLL_PRECISION).alias("sketch"))
    )


def merge_user_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches with the same role and date. The merge is idempotent."""
    return sketches.groupBy("token_role", "activity_date").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_active_users(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7)
) -> DataFrame:
    """Estimate distinct users per role over each trailing window ending on a sketch's date."""
    exploded = sketches.select(
        "*", explode(sequence(lit(0), lit(max(window_days) - 1))).alias("age")
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        ).alias(f"users_{days}d")
        for days in window_days
    )
    by_window_end = exploded.groupBy(
        "token_role", date_add("activity_date", "age").alias("activity_date")
    )
    return (
        by_window_end.agg(F.min("age").alias("age"), *estimates)
        .where("age = 0")
        .drop("age")
    )


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``users`` per token_role from ``start_date`` to ``end_date``, inclusive."""
    in_range = sketches.where(col("activity_date").between(start_date, end_date))
    return in_range.groupBy("token_role").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users")
    )


def _email_hash() -> Column:
    """Hash the lowercased email to reduce shuffle size and count empty strings, which the sketch would skip."""
    return xxhash64(lower("email")).alias("person")
