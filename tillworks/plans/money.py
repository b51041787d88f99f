"""Jobs for payouts, earnings statements and the escrow ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import escrow
from tillworks.operators.lifecycle import replay_log
from tillworks.sources.changes import Append
from tillworks.sources.warehouse import Warehouse, open_shop


def order_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    remainder_to_owner: bool = False,
) -> DataFrame:
    """Record each delivered order's payout split between courier and owner, skipping those already recorded."""
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    payouts = escrow.settlements(shop.escrows, shop.shop_orders, remainder_to_owner)
    if warehouse.has("payouts"):
        payouts = payouts.join(warehouse.read("payouts"), "contract", "left_anti")
    return warehouse.publish({"payouts": Append(payouts)}).read("payouts")


def courier_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each courier's deliveries, earnings and pending payouts."""
    return escrow.courier_earnings(open_shop(spark, data_dir).escrows)


def escrow_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily escrow inflows, outflows, stranded funds and balance."""
    shop = open_shop(spark, data_dir)
    return escrow.daily_ledger(replay_log(shop), shop.escrows)
