"""Customer analytics derived from orders. Customers are keyed by lowercase email and need not have an account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lower,
    months_between,
    struct,
    try_sum,
    when,
)

from tillworks.functions.columns import sum_if, sum_quantities
from tillworks.functions.money import total_as_double
from tillworks.functions.times import format_month, month_start
from tillworks.functions.wallets import wallet
from tillworks.operators import catalog, orders
from tillworks.operators.components import component_roots
from tillworks.operators.joins import skew_join
from tillworks.schemas import COMPLETE, OPEN_STATUSES
from tillworks.session import materialize
from tillworks.sources.tables import Shop


def summarize_customer_value(shop: Shop) -> DataFrame:
    """Return each customer's order count, spend, open order value, first and last order times, and favourite category."""
    status, price = col("status"), col("price")
    order_stats = shop.shop_orders.groupBy(customer()).agg(
        count("*").alias("order_count"),
        total_as_double(when(status == COMPLETE, price)).alias("spent"),
        total_as_double(when(status.isin(*OPEN_STATUSES), price)).alias("open_value"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    favourite_categories = (
        skew_join(
            orders.join_lines_to_orders(shop),
            catalog.get_distinct_links(shop),
            "product_id",
            "inner",
        )
        .groupBy(customer(), "category_id")
        .agg(sum_quantities().alias("units"))
        .groupBy("email")
        .agg(
            F.min(struct(-col("units"), "category_id"))["category_id"].alias(
                "favourite_category_id"
            )
        )
    )
    return order_stats.join(favourite_categories, "email", "left")


def compute_cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Compute monthly retention and order value for customer cohorts defined by first-order month."""
    month = month_start("created_at").alias("month")
    aggregations = try_sum("price").alias("exact"), total_as_double("price").alias(
        "value"
    )
    monthly_totals = shop_orders.groupBy(customer(), month).agg(*aggregations)
    exact_value = when(count("exact") == count("*"), try_sum("exact")).cast("double")
    # Both windows have at most one row per calendar month in each partition.
    cohorts = (
        monthly_totals.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("email"))
        )
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_later"),
        )
        .agg(
            count("*").alias("active_customers"),
            coalesce(exact_value, F.sum("value")).alias("order_value"),
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.select(
        format_month("cohort").alias("cohort_month"),
        "months_later",
        "active_customers",
        "order_value",
        "cohort_size",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )


def find_customers_without_account(shop: Shop) -> DataFrame:
    """Return customers with no account, with their order counts and the amount still held in escrow."""
    account_emails = shop.accounts.select(customer())
    funded_escrows = shop.escrows.where("paid AND NOT ended").select(
        "contract", "amount"
    )
    return (
        shop.shop_orders.withColumn("email", customer())
        .join(account_emails, "email", "left_anti")
        .join(funded_escrows, "contract", "left")
        .groupBy("email")
        .agg(
            count("*").alias("order_count"),
            count_if(col("status").isin(*OPEN_STATUSES)).alias("open_orders"),
            sum_if(col("amount").isNotNull(), "amount").alias("held_amount"),
            F.max("created_at").alias("last_order_at"),
        )
    )


def get_customer_wallets(shop: Shop) -> DataFrame:
    """Return the distinct (email, wallet) pairs on orders. ``wallet`` is null for orders without an escrow."""
    orders_with_escrows = shop.shop_orders.join(shop.escrows, "contract", "left")
    return orders_with_escrows.select(
        customer(), wallet("customer_address").alias("wallet")
    ).distinct()


def group_by_shared_wallets(shop: Shop) -> DataFrame:
    """Assign every customer to a connected component of customers linked by shared wallets."""
    customer_wallets = materialize(get_customer_wallets(shop))
    # Linking a wallet's users to the one with the smallest email connects them all with one edge each.
    first_users = (
        customer_wallets.dropna(subset="wallet")
        .groupBy("wallet")
        .agg(F.min("email").alias("first_user"))
    )
    roots = component_roots(
        skew_join(customer_wallets, first_users, "wallet", "inner").select(
            "email", "first_user"
        )
    )
    grouped = customer_wallets.join(
        roots.withColumnRenamed("node", "email"), "email", "left"
    ).select("email", "wallet", coalesce("root", "email").alias("group_email"))
    group_sizes = grouped.groupBy("group_email").agg(
        count_distinct("email").alias("group_size"),
        count_distinct("wallet").alias("wallet_count"),
    )
    members = grouped.select("email", "group_email").distinct()
    return skew_join(members, group_sizes, "group_email").select(
        "email", "group_email", "group_size", "wallet_count"
    )


def customer() -> Column:
    """Return the customer key: the ``email`` column normalized to lowercase."""
    return lower("email").alias("email")
