"""Queries over stored orders and order lines: headers, histories, invoices and report fact tables."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from tillworks.functions.columns import sum_quantities
from tillworks.functions.money import line_total_as_double
from tillworks.functions.times import date_of, format_iso_timestamp
from tillworks.operators import catalog
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.sources.tables import Shop

_REVERSED_JOIN_TYPES = {"left": "inner", "full": "left"}


def get_order_headers(shop: Shop) -> DataFrame:
    """Return orders with id and price renamed to ``order_id`` and ``order_price`` to avoid product column clashes."""
    return shop.shop_orders.withColumnsRenamed(
        {"id": "order_id", "price": "order_price"}
    )


def lines(shop: Shop) -> DataFrame:
    """Return line_id, order_id, product_id and quantity for every order line."""
    return shop.order_lines.withColumnRenamed("id", "line_id")


def join_lines_to_orders(shop: Shop) -> DataFrame:
    """Inner join order lines to their order headers."""
    return lines(shop).join(get_order_headers(shop), "order_id")


def latest_order_date(shop: Shop) -> Column:
    """Return the latest order date, used as the as-of date so that reports do not depend on the system clock."""
    return shop.shop_orders.agg(F.max(date_of("created_at"))).scalar()


def get_customer_orders(orders_df: DataFrame, customers: DataFrame | str) -> DataFrame:
    """Return the order headers matching one email or a DataFrame's ``email`` column, case-insensitively."""
    if isinstance(customers, str):
        matched_df = orders_df.where(lower("email") == lower(lit(customers)))
    else:
        emails_df = customers.select(lower("email").alias("customer")).distinct()
        matched_df = skew_join(
            orders_df.withColumn("customer", lower("email")),
            emails_df,
            "customer",
            "left_semi",
        )
    return matched_df.select(
        "id",
        "email",
        "price",
        "status",
        format_iso_timestamp("created_at").alias("created"),
    )


def build_order_history(
    shop: Shop, customers: DataFrame | str | None = None
) -> DataFrame:
    """Return one row per order, with a nested ``products`` array sorted by line id.

    As on the customer's status page, a product listed twice shows only its first quantity.
    """
    orders_df = shop.shop_orders.withColumn(
        "created", format_iso_timestamp("created_at")
    )
    lines_df = lines(shop)
    if customers is not None:
        orders_df = get_customer_orders(shop.shop_orders, customers)
        lines_df = lines_df.join(
            orders_df.select(col("id").alias("order_id")), "order_id", "left_semi"
        )
    first_line_aggs = [
        F.min("line_id").alias("line_id"),
        min_by("quantity", "line_id").alias("quantity"),
    ]
    items_df = _aggregate_by_order_product(lines_df, shop, *first_line_aggs)
    item = struct("line_id", "name", "price", "quantity", "categories")
    item_arrays_df = items_df.groupBy("order_id").agg(
        sort_array(collect_list(item)).alias("listed")
    )
    products = coalesce(
        transform("listed", lambda product: product.dropFields("line_id")), array()
    )
    return (
        orders_df.withColumnRenamed("id", "order_id")
        .join(item_arrays_df, "order_id", "left")
        .withColumn("products", products)
        .select("order_id", "email", "status", "price", "created", "products")
    )


def explode_order_history(history_df: DataFrame) -> DataFrame:
    """Flatten ``build_order_history`` output to one row per item. An empty order yields one row with item_no 0."""
    items_df = history_df.select(
        "*", posexplode_outer("products").alias("at", "product")
    )
    item_no = coalesce(col("at") + 1, lit(0)).alias("item_no")
    order_price = col("price").alias("order_price")
    return items_df.select(
        "order_id", item_no, "email", "status", order_price, "created", "product.*"
    )


def build_invoice_lines(shop: Shop) -> DataFrame:
    """Return one row per order and product, with its total quantity and value at the catalog price."""
    measures = [sum_quantities().alias("quantity"), count("*").alias("line_count")]
    aggregated_df = _aggregate_by_order_product(
        join_lines_to_orders(shop), shop, *measures
    )
    line_value = line_total_as_double("price", "quantity").alias("line_value")
    return aggregated_df.select(
        "order_id",
        "product_id",
        "name",
        "price",
        "quantity",
        "line_count",
        line_value,
        "categories",
    )


def build_product_order_facts(
    shop: Shop, how: Literal["left", "full"] = "full"
) -> DataFrame:
    """Join products to lines and orders. 'left' keeps all products; 'full' keeps all rows of all three tables.

    A full outer join supports neither skew splitting nor broadcasting, so the joins start from
    the lines and the rows without lines are unioned in afterwards.
    """
    products_df = shop.products.select(col("id").alias("product_id"), "name")
    orders_df = get_order_headers(shop).select("order_id", "status")
    joined_df = (
        lines(shop)
        .withColumnsRenamed({"product_id": "named_product", "order_id": "named_order"})
        .join(orders_df, col("named_order") == col("order_id"), "left")
        .join(
            products_df,
            col("named_product") == col("product_id"),
            _REVERSED_JOIN_TYPES[how],
        )
    )
    dfs = [
        joined_df,
        products_df.join(
            lines(shop).select("product_id").distinct(), "product_id", "left_anti"
        ),
    ]
    if how == "full":
        dfs.append(
            orders_df.join(
                lines(shop).select("order_id").distinct(), "order_id", "left_anti"
            )
        )
    return union_by_name(*dfs).select(
        "product_id", "name", "line_id", "quantity", "order_id", "status"
    )


def build_category_order_facts(
    shop: Shop, how: Literal["left", "full"] = "left"
) -> DataFrame:
    """Join every category to its links, products, lines and orders, with nulls from the first unmatched join on.

    With 'full', also include the links, products, lines and orders that match no category.
    """
    links_df = shop.product_categories.withColumnRenamed("id", "link_id")
    categories_df = catalog.categories(shop).withColumnRenamed("name", "category_name")
    category_links_df = links_df.join(
        categories_df, "category_id", _REVERSED_JOIN_TYPES[how]
    )
    return union_by_name(
        skew_join(
            build_product_order_facts(shop, how),
            category_links_df,
            "product_id",
            _REVERSED_JOIN_TYPES[how],
        ),
        category_links_df.join(catalog.products(shop), "product_id", "left_anti").drop(
            "product_id"
        ),
        categories_df.join(
            links_df.select("category_id").distinct(), "category_id", "left_anti"
        ),
    ).select(
        "category_name",
        "link_id",
        "product_id",
        "line_id",
        "quantity",
        "order_id",
        "status",
    )


def _aggregate_by_order_product(
    lines_df: DataFrame, shop: Shop, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` per order and product and join product details, dropping unknown products."""
    aggregated_df = lines_df.groupBy("order_id", "product_id").agg(*measures)
    return skew_join(
        aggregated_df, catalog.collect_product_categories(shop), "product_id", "inner"
    )
