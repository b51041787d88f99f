"""Sales analyses by product, category and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    unix_date,
    when,
)

from tillworks.functions.columns import or_zero, sum_quantities
from tillworks.functions.times import date_of, format_month, month_start
from tillworks.operators import catalog, orders, reports
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.operators.ordering import with_running_totals
from tillworks.session import materialize
from tillworks.sources.tables import Shop

# A product gets the first class whose threshold exceeds the revenue percentage of all higher-ranked products.
REVENUE_CLASSES = {"A": 80, "B": 95}


def compute_category_rollup(shop: Shop) -> DataFrame:
    """Aggregate delivered units, revenue and order counts by category and month, by category, by month and overall.

    A line can belong to several categories, so monthly and grand totals are computed from the
    lines rather than from the category rows to avoid double counting.
    """
    # Each product appears once per category, and once with a null category for the shop-wide totals.
    products_df = catalog.products(shop).select("product_id", "price")
    product_scopes_df = union_by_name(
        catalog.get_distinct_links(shop).join(products_df, "product_id"), products_df
    )
    measures = [
        sum_quantities("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    ]
    monthly_df = (
        skew_join(
            reports.delivered_lines(shop), product_scopes_df, "product_id", "inner"
        )
        .withColumns(
            {"units": col("quantity"), "revenue": col("price") * col("quantity")}
        )
        .groupBy("category_id", month_start("created_at").alias("month"))
        .agg(*measures, count_distinct("order_id").alias("order_count"))
    )
    # Each order belongs to one month, so distinct order counts are additive across months.
    rollup_df = monthly_df.groupingSets(
        [["category_id", "month"], ["category_id"]], "category_id", "month"
    ).agg(*measures, F.sum("order_count").alias("order_count"))
    has_category = col("category_id").isNotNull()
    has_month = col("month").isNotNull()
    grain = (
        when(has_category & has_month, "category_month")
        .when(has_category, "category")
        .when(has_month, "month")
    )
    return rollup_df.select(
        grain.otherwise("total").alias("grain"),
        or_zero("category_id"),
        coalesce(format_month("month"), lit("all")).alias("order_month"),
        "units",
        "revenue",
        "order_count",
    )


def get_top_products(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return each category's ``top_n`` best-selling products, with their share of its delivered units."""
    sold_products_df = (
        reports.units_sold(shop)
        .where("sold > 0")
        .join(catalog.products(shop), "product_id")
    )
    candidates_df = materialize(
        sold_products_df.join(catalog.get_distinct_links(shop), "product_id").drop(
            "price"
        )
    )
    totals_df = candidates_df.groupBy("category_id").agg(F.sum("sold").alias("total"))
    # Spark applies the window group limit in each task before the shuffle, so large categories do not cause skew.
    rank = row_number().over(
        Window.partitionBy("category_id").orderBy(desc("sold"), "product_id")
    )
    top_products_df = (
        candidates_df.withColumn("place", rank)
        .where(col("place") <= top_n)
        .join(totals_df, "category_id")
    )
    return top_products_df.select(
        "category_id",
        "place",
        "product_id",
        "name",
        "sold",
        expr("double(sold) / total").alias("share"),
    )


def classify_by_revenue(shop: Shop) -> DataFrame:
    """Rank products with positive delivered revenue and assign ABC classes by cumulative revenue share."""
    revenue_df = materialize(
        reports.units_sold(shop)
        .join(catalog.products(shop), "product_id")
        .select("product_id", (col("price") * col("sold")).alias("revenue"))
        .where("revenue > 0")
    )
    sort_order = [desc("revenue"), "product_id"]
    ranked_df = with_running_totals(
        revenue_df, sort_order, place=lit(1), so_far=col("revenue")
    )
    ranked_df = ranked_df.withColumn("total", revenue_df.agg(F.sum("revenue")).scalar())
    preceding_revenue = col("so_far") - col("revenue")
    class_exprs = (
        when(preceding_revenue * 100 < col("total") * percent, name)
        for name, percent in REVENUE_CLASSES.items()
    )
    return ranked_df.select(
        "product_id",
        "revenue",
        "place",
        (col("so_far").cast("double") / col("total").cast("double")).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("revenue_class"),
    )


def idle_products(shop: Shop, min_idle_days: int = 90) -> DataFrame:
    """Return products never ordered, or last ordered at least ``min_idle_days`` before the latest order date."""
    demand_df = (
        orders.join_lines_to_orders(shop)
        .groupBy("product_id")
        .agg(
            F.max("created_at").alias("last_ordered_at"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    idle_days = datediff(
        orders.latest_order_date(shop), date_of("last_ordered_at")
    ).alias("idle_days")
    return (
        catalog.products(shop)
        .join(demand_df, "product_id", "left")
        .select(
            "product_id",
            "name",
            "price",
            "last_ordered_at",
            idle_days,
            or_zero("order_count"),
        )
        .where(col("idle_days").isNull() | (col("idle_days") >= min_idle_days))
    )


def compute_daily_units(shop: Shop) -> DataFrame:
    """Sum the ``units`` ordered per product_id and order_date, regardless of order status."""
    grouped = orders.join_lines_to_orders(shop).groupBy(
        "product_id", date_of("created_at").alias("order_date")
    )
    return grouped.agg(sum_quantities().alias("units"))


def compute_demand_trend(shop: Shop) -> DataFrame:
    """Compute daily units per product, with rolling sums over 7 and 28 calendar days and a running total."""
    # Lines are pre-aggregated, so each window partition has at most one row per day.
    product_window = Window.partitionBy("product_id").orderBy(unix_date("order_date"))
    frame_starts = {
        "units_7d": -6,
        "units_28d": -27,
        "units_to_date": Window.unboundedPreceding,
    }
    daily_units_df = compute_daily_units(shop).join(
        catalog.products(shop).select("product_id"), "product_id"
    )
    return daily_units_df.withColumns(
        {
            name: F.sum("units").over(product_window.rangeBetween(start, 0))
            for name, start in frame_starts.items()
        }
    )


def category_rank_by_month(shop: Shop) -> DataFrame:
    """Rank categories for each month with orders, including the rank change since the previous such month."""
    month = month_start("created_at").alias("month")
    product_units_df = (
        reports.delivered_lines(shop)
        .groupBy("product_id", month)
        .agg(sum_quantities().alias("sold"))
    )
    category_units_df = (
        catalog.links(shop)
        .join(product_units_df, "product_id")
        .groupBy("category_id", "month")
        .agg(F.sum("sold").alias("total_quantity"))
    )
    months = (
        shop.shop_orders.select(month).distinct().agg(collect_list("month")).scalar()
    )
    category_months_df = (
        catalog.categories(shop)
        .withColumn("months", months)
        .select("category_id", "name", explode("months").alias("month"))
    )
    zero_filled_df = category_months_df.join(
        category_units_df, ["category_id", "month"], "left"
    ).withColumn("total_quantity", or_zero("total_quantity"))
    previous_rank = lag("place").over(
        Window.partitionBy("category_id").orderBy("month")
    )
    return reports.ranked(zero_filled_df, "total_quantity", within="month").select(
        format_month("month").alias("order_month"),
        "name",
        "total_quantity",
        "place",
        (previous_rank - col("place")).alias("places_gained"),
    )
