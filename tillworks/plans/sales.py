"""Sales analytics for products, categories and baskets."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.columns import cast_units_to_bigint
from tillworks.functions.money import cast_money_to_double
from tillworks.operators import baskets, sales, sketches
from tillworks.sources.warehouse import open_shop


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivered units, revenue and orders by category and month, without double-counting lines in totals."""
    return cast_units_to_bigint(
        cast_money_to_double(sales.compute_category_rollup(open_shop(spark, data_dir)))
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category's ten best sellers with their share of its delivered units."""
    return cast_units_to_bigint(sales.get_top_products(open_shop(spark, data_dir)))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by delivered revenue and assign ABC classes."""
    return cast_money_to_double(sales.classify_by_revenue(open_shop(spark, data_dir)))


def idle_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products with no orders in the last 90 days, including those never ordered."""
    return cast_money_to_double(sales.idle_products(open_shop(spark, data_dir)))


def product_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily units with rolling one-week and four-week sums and a running total."""
    return cast_units_to_bigint(sales.compute_demand_trend(open_shop(spark, data_dir)))


def category_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories within each month, with each one's change in rank."""
    return cast_units_to_bigint(
        sales.category_rank_by_month(open_shop(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.find_frequent_pairs(
        baskets.get_basket_items(open_shop(spark, data_dir))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    return baskets.find_frequent_itemsets(
        baskets.get_basket_items(open_shop(spark, data_dir))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph."""
    return baskets.compute_copurchase_rank(
        baskets.get_basket_items(open_shop(spark, data_dir))
    )


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who have received products in each category."""
    return sketches.estimate_category_buyers(open_shop(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order totals per month and status."""
    return sketches.estimate_order_value_quantiles(
        open_shop(spark, data_dir).shop_orders
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products (heavy hitters) in the order lines without counting every product."""
    return sketches.estimate_best_sellers(open_shop(spark, data_dir).order_lines)
