"""Jobs that apply payment, pickup and delivery commands to orders and escrows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.checks import accepted
from tillworks.functions.money import cast_money_to_double
from tillworks.operators import fulfilment
from tillworks.operators.joins import filter_by_keys, bloom_filter_by_keys
from tillworks.operators.lifecycle import (
    Replay,
    build_order_states,
    parse_commands,
    validate_commands,
    replay_log,
)
from tillworks.schemas import COMMAND_KINDS, DELIVER, PAY, PICK_UP
from tillworks.session import run_concurrently, materialize
from tillworks.sources.changes import Append, Changes, Upsert
from tillworks.sources.warehouse import LIVE_TABLES, Warehouse, open_shop


def order_lifecycle_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Apply all kinds of logged commands to orders and escrows and return each command's outcome."""
    outcomes = _apply_commands(spark, data_dir, output_dir, requests_dir, COMMAND_KINDS)
    return outcomes.select("command_id", "kind", "order_id", "message")


def apply_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Apply payment commands only. The customer's first valid payment funds the order's escrow."""
    outcomes = _apply_commands(spark, data_dir, output_dir, requests_dir, (PAY,))
    return outcomes.select("command_id", "order_id", "message", "amount")


def apply_pickups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Apply pickup commands only. A paid order is assigned to the first courier who claims it."""
    outcomes = _apply_commands(spark, data_dir, output_dir, requests_dir, (PICK_UP,))
    return outcomes.select("command_id", "order_id", "message", "courier_address")


def apply_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Apply delivery confirmations only. The customer's signature completes an in-transit order."""
    return _apply_commands(
        spark, data_dir, output_dir, requests_dir, (DELIVER,)
    ).select("command_id", "order_id", "message")


def order_command_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order id, order status and required fields of each command without applying it."""
    shop = open_shop(spark, data_dir)
    return validate_commands(parse_commands(shop.order_commands), shop.shop_orders)


def order_state_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Merge commands into a state table with one row per order and return that table."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    _, changes = plan_state_updates(
        warehouse, open_shop(spark, requests_dir or data_dir).order_commands
    )
    states = warehouse.publish(changes).read("order_states")
    return states.select(
        "order_id", "status", "paid", "ended", "amount", "courier_address", "changed_at"
    )


def order_stage_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 table of each order's stages and their validity periods."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    commands = open_shop(spark, requests_dir or data_dir).order_commands
    replay, changes = plan_state_updates(warehouse, commands, "the stage history")
    warehouse.seeded(
        "order_stages",
        lambda _: fulfilment.get_open_periods(warehouse.read("order_states")),
    )
    stage_upsert = Upsert(
        fulfilment.get_changed_periods(replay), ["order_id", "version"]
    )
    return warehouse.publish(changes | {"order_stages": stage_upsert}).read(
        "order_stages"
    )


def open_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of open orders by pending step and age in weeks."""
    return cast_money_to_double(fulfilment.open_order_aging(open_shop(spark, data_dir)))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders entering, leaving and remaining in each stage per day."""
    return fulfilment.compute_daily_backlog(open_shop(spark, data_dir))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each courier's accepted and rejected pickups, and their typical and tail transit times."""
    return fulfilment.compute_lead_times(replay_log(open_shop(spark, data_dir)))


def commands_on_foreign_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who paid for or confirmed other customers' orders; the shop only verifies wallets."""
    shop = open_shop(spark, data_dir)
    return fulfilment.count_foreign_order_commands(replay_log(shop), shop.shop_orders)


def plan_order_updates(
    warehouse: Warehouse, commands: DataFrame, kinds: tuple[str, ...] = COMMAND_KINDS
) -> Changes:
    """Plan the changes to ``shop_orders`` and ``escrows`` for unprocessed commands.

    Most orders have no commands, so they and their escrows are filtered out at scan time.
    """
    warehouse.reserve_for(LIVE_TABLES)
    shop = warehouse.shop
    new_commands = warehouse.unseen(commands, "command_outcomes", "command_id")
    materialize_compact = partial(materialize, compact=True)
    parsed = materialize_compact(parse_commands(new_commands, kinds))
    orders = materialize_compact(
        bloom_filter_by_keys(
            shop.shop_orders, parsed.select(col("order_id").alias("id")), ["id"]
        )
    )
    escrows = bloom_filter_by_keys(shop.escrows, orders, ["contract"])
    replay = Replay(
        parsed, build_order_states(shop.replacing(shop_orders=orders, escrows=escrows))
    )
    results = (
        replay.changed_orders(orders),
        replay.changed_escrows(orders, escrows),
        replay.outcomes,
    )
    changed_orders, changed_escrows, outcomes = run_concurrently(
        warehouse.spark, *(partial(materialize_compact, df) for df in results)
    )
    rejected = outcomes.where(~accepted()).select(
        "command_id", "ts", "kind", "email", "order_id", "message"
    )
    return {
        "shop_orders": Upsert(changed_orders, ["id"]),
        "escrows": Upsert(changed_escrows, ["contract"]),
        "command_outcomes": Append(outcomes),
        "rejected_commands": Append(rejected),
    }


def plan_state_updates(
    warehouse: Warehouse, commands: DataFrame, purpose: str = "order states"
) -> tuple[Replay, Changes]:
    """Replay unprocessed commands and return the replay and the planned changes to ``order_states``.

    That table pre-joins orders and escrows, which suits frequent runs on small batches of commands.
    It is range-partitioned by order id, so commands for recent orders do not rewrite older files.
    """
    warehouse.reserve_for(purpose)
    parsed, states = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            parse_commands(warehouse.unseen(commands, "merged_commands", "command_id"))
        ),
        lambda: warehouse.seeded(
            "order_states",
            lambda shop: build_order_states(shop).repartitionByRange("order_id"),
        ),
    )
    replay = Replay(parsed, filter_by_keys(states, parsed, "order_id"))
    return replay, {
        "order_states": Upsert(replay.changed_states, ["order_id"]),
        "merged_commands": Append(replay.outcomes),
    }


def _apply_commands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    requests_dir: str | None,
    kinds: tuple[str, ...],
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir, data_dir)
    warehouse.publish(
        plan_order_updates(
            warehouse, open_shop(spark, requests_dir or data_dir).order_commands, kinds
        )
    )
    return warehouse.read("command_outcomes").where(col("kind").isin(*kinds))
