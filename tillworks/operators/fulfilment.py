"""Order fulfilment views: work queues, stage history, lead times and delivery trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from tillworks.functions.checks import accepted
from tillworks.functions.columns import or_zero
from tillworks.functions.money import total_as_double
from tillworks.functions.times import date_of, hours_between
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.operators.lifecycle import (
    Replay,
    build_order_states,
    replay_log,
    derive_status,
)
from tillworks.operators.ordering import with_position
from tillworks.operators.orders import latest_order_date
from tillworks.schemas import (
    COMMAND_KINDS,
    CREATED,
    DELIVER,
    OPEN_STATUSES,
    PENDING,
    PICK_UP,
)
from tillworks.session import materialize
from tillworks.sources.tables import Shop


def orders_to_deliver(orders: DataFrame) -> DataFrame:
    """Return the id and email of every order awaiting courier pick-up, whether paid or not."""
    return orders.where(col("status") == CREATED).select("id", "email")


def open_order_aging(shop: Shop) -> DataFrame:
    """Aggregate the count and value of open orders by fulfilment stage and age in weeks."""
    stage = (
        when(col("status") == PENDING, "in_transit")
        .when(col("paid"), "awaiting_courier")
        .otherwise("unpaid")
    )
    age_weeks = floor(
        datediff(latest_order_date(shop), date_of("created_at")) / 7
    ).cast("int")
    return (
        shop.shop_orders.where(col("status").isin(*OPEN_STATUSES))
        .join(shop.escrows, "contract", "left")
        .withColumns({"stage": stage, "age_weeks": age_weeks})
        .groupBy("stage", "age_weeks")
        .agg(
            count("*").alias("order_count"),
            count_distinct(F.lower("email")).alias("customer_count"),
            total_as_double("price").alias("price_sum"),
            F.min(struct("created_at", "id"))["id"].alias("oldest_order_id"),
        )
    )


def get_open_periods(states: DataFrame) -> DataFrame:
    """Return each order's current row in the SCD Type 2 stage history, with a null ``valid_to``."""
    return states.select(
        "order_id", "version", _current_period().alias("period")
    ).select(
        "order_id",
        "version",
        "period.*",
        lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def get_changed_periods(replay: Replay) -> DataFrame:
    """Return the stage history rows that a replay closes or inserts, at most four per order."""

    def build_milestone_period(kind: str) -> Column:
        status = derive_status(lit(kind == PICK_UP), lit(kind == DELIVER))
        milestone = col(kind)
        return when(
            milestone.isNotNull(),
            _period(status, lit(True), milestone["command_id"], milestone["ts"]),
        )

    periods = array_compact(
        array(_current_period(), *map(build_milestone_period, COMMAND_KINDS))
    )
    order_periods = replay.milestones.select(
        "order_id", "version", periods.alias("periods")
    )
    return order_periods.select(
        "*", posexplode("periods").alias("at", "period")
    ).select(
        "order_id",
        (col("version") + col("at")).alias("version"),
        "period.*",
        get("periods", col("at") + 1)["valid_from"].alias("valid_to"),
    )


def compute_daily_backlog(shop: Shop) -> DataFrame:
    """Count order entries, exits and end-of-day backlog per stage for each day the command log spans."""
    transitions = get_changed_periods(replay_log(shop)).select(
        "stage",
        posexplode(array(date_of("valid_from"), date_of("valid_to"))).alias(
            "leaves", "backlog_date"
        ),
    )
    daily_counts = materialize(
        transitions.dropna(subset="backlog_date")
        .groupBy("stage", "backlog_date")
        .agg(
            count_if(col("leaves") == 0).alias("entered"),
            count_if(col("leaves") == 1).alias("moved_on"),
        )
    )
    opening_counts = (
        union_by_name(get_open_periods(build_order_states(shop)), daily_counts)
        .groupBy("stage")
        .agg(count("order_id").alias("opening"))
    )
    dates = shop.order_commands.agg(
        sequence(F.min(date_of("ts")), F.max(date_of("ts")))
    ).scalar()
    date_spine = opening_counts.withColumn("dates", dates).select(
        "stage", "opening", explode("dates").alias("backlog_date")
    )
    # Each stage's window partition has only one row per day.
    cumulative_change = F.sum(col("entered") - col("moved_on")).over(
        Window.partitionBy("stage").orderBy("backlog_date")
    )
    filled_counts = date_spine.join(
        daily_counts, ["stage", "backlog_date"], "left"
    ).fillna(0)
    return filled_counts.select(
        *daily_counts.columns, (col("opening") + cumulative_change).alias("orders")
    )


def get_trips(replay: Replay) -> DataFrame:
    """Return one row per accepted pick-up, with the transit time in ``hours`` if it was delivered."""
    picked_up_at = col(PICK_UP)["ts"]
    delivered_at = col(DELIVER)["ts"]
    return replay.milestones.dropna(subset=PICK_UP).select(
        "order_id",
        F.lower(col(PICK_UP)["email"]).alias("email"),
        picked_up_at.alias("picked_up_at"),
        delivered_at.alias("delivered_at"),
        hours_between(picked_up_at, delivered_at).alias("hours"),
    )


def compute_lead_times(replay: Replay) -> DataFrame:
    """Return each courier's accepted and rejected pick-ups, deliveries, and exact median and p90 transit hours."""
    pickup_counts = (
        replay.outcomes.where(col("kind") == PICK_UP)
        .groupBy(F.lower("email").alias("email"))
        .agg(
            count_if(accepted()).alias("pickups"),
            count_if(~accepted()).alias("refused"),
        )
    )
    # Compute quantiles from ranks: Spark's exact percentile would buffer all of a courier's trips in one task.
    completed_trips = (
        get_trips(replay).dropna(subset="hours").select("email", "hours", "order_id")
    )
    ranked_trips = with_position(
        completed_trips, ["hours", "order_id"], "rank", within="email"
    )
    delivery_counts = completed_trips.groupBy("email").agg(
        count("*").alias("delivered")
    )
    quantiles = (
        skew_join(ranked_trips, delivery_counts, "email")
        .groupBy("email", "delivered")
        .agg(_quantile(0.5).alias("median_hours"), _quantile(0.9).alias("p90_hours"))
    )
    return pickup_counts.join(quantiles, "email", "left").select(
        "email", "pickups", "refused", or_zero("delivered"), "median_hours", "p90_hours"
    )


def count_foreign_order_commands(replay: Replay, orders: DataFrame) -> DataFrame:
    """Count the payments and delivery confirmations each caller sent for other customers' orders."""
    owners = orders.select(
        col("id").alias("order_id"), F.lower("email").alias("customer")
    )
    return (
        replay.outcomes.where(col("kind") != PICK_UP)
        .withColumn("email", F.lower("email"))
        .join(owners, "order_id")
        .where(col("email") != col("customer"))
        .groupBy("email")
        .agg(
            count("*").alias("attempts"),
            count_if(accepted()).alias("accepted"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("customer").alias("customer_count"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


def _period(
    status: Column, is_paid: Column, command_id: Column, valid_from: Column
) -> Column:
    stage = when((status == CREATED) & is_paid, "PAID").otherwise(status)
    return struct(
        stage.alias("stage"),
        command_id.alias("command_id"),
        valid_from.alias("valid_from"),
    )


def _current_period() -> Column:
    return _period(col("status"), col("paid"), col("changed_by"), col("changed_at"))


def _quantile(probability: float) -> Column:
    """Linearly interpolate between the two ranked values on either side of the quantile's position."""
    position = probability * (col("delivered") - 1)
    lower = F.max(when(col("rank") - 1 == floor(position), col("hours")))
    upper = F.max(when(col("rank") - 1 == ceil(position), col("hours")))
    return lower + (upper - lower) * (position - floor(position))
