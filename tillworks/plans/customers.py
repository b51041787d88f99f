"""Customer and session analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.checks import accepted
from tillworks.functions.money import cast_money_to_double
from tillworks.operators import activity, customers, sketches
from tillworks.operators.intake import request_verdicts
from tillworks.sources.changes import Replace
from tillworks.sources.warehouse import Warehouse, open_shop


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend, first and last order, and favourite category."""
    return cast_money_to_double(
        customers.summarize_customer_value(open_shop(spark, data_dir))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-order month."""
    return cast_money_to_double(
        customers.compute_cohort_retention(open_shop(spark, data_dir).shop_orders)
    )


def orders_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose account was deleted but who still have orders, and possibly funds."""
    return customers.find_customers_without_account(open_shop(spark, data_dir))


def wallet_linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected directly or transitively by shared wallets."""
    return customers.group_by_shared_wallets(open_shop(spark, data_dir))


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize customer requests and flag the sessions that converted from a search to an order."""
    return activity.customer_sessions(open_shop(spark, data_dir).access_log)


def search_to_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each new order to the customer's last preceding search, to show which terms convert."""
    shop = open_shop(spark, data_dir)
    accepted_requests = request_verdicts(shop.order_requests, shop.products).where(
        accepted()
    )
    return cast_money_to_double(
        activity.attribute_orders_to_searches(shop.access_log, accepted_requests)
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the access log into the stored daily sketches and estimate daily and weekly active users."""
    warehouse = Warehouse(spark, output_dir)
    daily_sketches = sketches.build_daily_user_sketches(
        open_shop(spark, data_dir).access_log
    )
    if warehouse.has("daily_user_sketches"):
        daily_sketches = sketches.merge_user_sketches(
            daily_sketches.unionByName(warehouse.read("daily_user_sketches"))
        )
    return sketches.estimate_active_users(
        warehouse.publish({"daily_user_sketches": Replace(daily_sketches)}).read(
            "daily_user_sketches"
        )
    )
