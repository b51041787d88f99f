"""Order intake jobs, and order exports for customers, couriers and billing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lower

from tillworks.functions.columns import cast_units_to_bigint
from tillworks.functions.money import cast_money_to_double
from tillworks.functions.wallets import ZERO_ADDRESS
from tillworks.operators import fulfilment, intake, orders
from tillworks.operators.catalog import with_joined_categories
from tillworks.session import run_concurrently
from tillworks.sources.changes import Append, Changes, JsonRecords
from tillworks.sources.warehouse import LIVE_TABLES, PREVIEWS, Warehouse, open_shop

OWNER_SETTING = "spark.tillworks.ownerAddress"
STATUS_ROUTE = "/status"


def order_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Create priced, unpaid orders with lines and escrows from order requests; return all outcomes."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    requests = open_shop(spark, requests_dir or data_dir).order_requests
    warehouse.publish(plan_order_intake(warehouse, requests, usual_owner))
    return warehouse.read("order_outcomes").select(
        "request_id", "message", "order_id", "line_count", "price"
    )


def order_new_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a preview of the order lines table after intake; return the new lines with their values."""
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, data_dir)
    warehouse.reserve_for(PREVIEWS)
    processed_table = "requests_in_order_lines"
    result = intake.OrderIntake(
        warehouse.unseen(shop.order_requests, processed_table, "request_id"), shop
    )
    warehouse.publish(
        {"order_lines": Append(result.lines), processed_table: Append(result.verdicts)}
    )
    return warehouse.added("order_lines")


def order_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order request and return its error message or price, without placing orders."""
    shop = open_shop(spark, data_dir)
    validation_results = intake.request_verdicts(shop.order_requests, shop.products)
    return validation_results.select("request_id", "message", "line_count", "price")


def repeated_order_submissions(
    spark: SparkSession, data_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Find likely duplicate orders: the same customer and request body within ``within_seconds``."""
    shop = open_shop(spark, data_dir)
    return intake.repeated_submissions(
        shop.order_requests, shop.products, within_seconds
    )


def order_request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order request bodies into item rows that distinguish missing, invalid and valid values."""
    items = intake.request_items(open_shop(spark, data_dir).order_requests)
    return items.select(
        "request_id", "item_no", "id_state", "quantity_state", "product_id", "quantity"
    )


def order_item_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid order request item with its error message."""
    shop = open_shop(spark, data_dir)
    return intake.item_errors(shop.order_requests, shop.products)


def order_history_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    email: str | None = None,
) -> DataFrame:
    """Publish one nested JSON record per order, sorted by customer; return one row per product in each order."""
    history = orders.build_order_history(open_shop(spark, data_dir), email).orderBy(
        lower("email"), "order_id"
    )
    warehouse = Warehouse(spark, output_dir).publish(
        {"order_history": JsonRecords(history)}
    )
    return cast_money_to_double(
        with_joined_categories(
            orders.explode_order_history(warehouse.read_export("order_history"))
        )
    )


def customer_order_headers(
    spark: SparkSession, data_dir: str, email: str | None = None
) -> DataFrame:
    """List the order headers for one email, or for all customers who requested their order status."""
    shop = open_shop(spark, data_dir)
    customers = (
        shop.access_log.where(col("route") == STATUS_ROUTE) if email is None else email
    )
    return cast_money_to_double(orders.get_customer_orders(shop.shop_orders, customers))


def order_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and product, with its total quantity, value and categories."""
    return cast_units_to_bigint(
        cast_money_to_double(
            with_joined_categories(
                orders.build_invoice_lines(open_shop(spark, data_dir))
            )
        )
    )


def orders_to_deliver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all orders awaiting courier pickup as JSON records."""
    awaiting_pickup = fulfilment.orders_to_deliver(
        open_shop(spark, data_dir).shop_orders
    )
    Warehouse(spark, output_dir).publish(
        {"orders_to_deliver": JsonRecords(awaiting_pickup)}
    )
    return awaiting_pickup


def plan_order_intake(
    warehouse: Warehouse,
    requests: DataFrame,
    resolve_owner: Callable[[Warehouse], str | None],
) -> Changes:
    """Build the appends to the shop and quarantine tables for unprocessed order requests.

    Escrows are created only if ``resolve_owner`` returns a payee wallet address.
    """
    warehouse.reserve_for(LIVE_TABLES)
    new_requests = warehouse.unseen(requests, "order_outcomes", "request_id")
    result, owner = run_concurrently(
        warehouse.spark,
        lambda: intake.OrderIntake(new_requests, warehouse.shop),
        lambda: resolve_owner(warehouse),
    )
    escrows = {"escrows": Append(result.escrows(owner))} if owner else {}
    return escrows | {
        "shop_orders": Append(result.orders),
        "order_lines": Append(result.lines),
        "order_outcomes": Append(result.outcomes),
        "rejected_order_requests": Append(result.rejected),
    }


def get_configured_owner(warehouse: Warehouse) -> str | None:
    """Return the configured payee wallet address for new escrows, or None if unset."""
    return warehouse.spark.conf.get(OWNER_SETTING, None)


def usual_owner(warehouse: Warehouse) -> str:
    """Return the configured owner address, falling back to the most common one in the stored escrows."""
    if configured_owner := get_configured_owner(warehouse):
        return configured_owner
    if "owner_address" not in warehouse.notes:
        most_common = (
            warehouse.shop.escrows.groupBy("owner_address")
            .count()
            .orderBy(desc("count"), "owner_address")
            .first()
        )
        warehouse.notes["owner_address"] = (
            most_common.owner_address if most_common else f"0x{ZERO_ADDRESS}"
        )
    return warehouse.notes["owner_address"]
