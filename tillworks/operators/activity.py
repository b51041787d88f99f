"""User activity analytics: sessions, search conversion, zero-result searches and failed login bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
    try_sum,
    when,
)

from tillworks.functions.checks import accepted
from tillworks.functions.columns import or_zero
from tillworks.functions.times import interval_seconds, time_bucket
from tillworks.operators.accounts import BAD_CREDENTIALS
from tillworks.operators.customers import customer
from tillworks.operators.joins import union_by_name
from tillworks.operators.ordering import with_previous
from tillworks.operators.search import (
    SEARCH_ROUTE,
    TERM_COLUMNS,
    CatalogSearch,
    get_logged_searches,
)
from tillworks.session import materialize
from tillworks.sources.tables import Shop

ORDER_ROUTE = "/order"


def sessionize_events(
    events: DataFrame, gap_seconds: int, *aggregations: Column
) -> DataFrame:
    """Group each email's events into sessions, splitting on gaps longer than ``gap_seconds``.

    Events in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated.
    This limits each window partition to one row per bucket, even for a hot key. Returns one row per
    email and bucket (``slot``), with first_at, last_at, the ``aggregations`` and a session number (``run``).
    """
    buckets = events.groupBy(
        "email", time_bucket(col("ts"), gap_seconds).alias("slot")
    ).agg(F.min("ts").alias("first_at"), F.max("ts").alias("last_at"), *aggregations)
    email_window = Window.partitionBy("email").orderBy("slot")
    is_new_session = col("first_at") > lag("last_at").over(
        email_window
    ) + interval_seconds(gap_seconds)
    return (
        buckets.withColumn("paused", is_new_session)
        .withColumn("run", count_if("paused").over(email_window))
        .drop("paused")
    )


def customer_sessions(access_log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Return one row per customer session, flagged as converted if an order call followed a search."""
    customer_requests = access_log.where(
        col("email").isNotNull() & (col("token_role") == "customer")
    )
    is_search = col("route") == SEARCH_ROUTE
    is_order = col("route") == ORDER_ROUTE
    buckets = sessionize_events(
        customer_requests.select("access_id", "ts", "route", customer()).distinct(),
        gap_seconds,
        count("*").alias("calls"),
        count_if(is_search).alias("searches"),
        count_if(is_order).alias("order_calls"),
        F.min(when(is_search, col("ts"))).alias("first_search"),
        F.max(when(is_order, col("ts"))).alias("last_order"),
    )
    sessions = buckets.groupBy("email", "run").agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        *(
            F.sum(column).alias(column)
            for column in ("calls", "searches", "order_calls")
        ),
        coalesce(F.max("last_order") > F.min("first_search"), lit(False)).alias(
            "converted"
        ),
    )
    return sessions.drop("run")


def find_failed_login_bursts(
    login_outcomes: DataFrame, gap_seconds: int = 300, min_failures: int = 5
) -> DataFrame:
    """Find bursts of invalid-credential logins per email, flagging any success during or shortly after each."""
    attempts = materialize(
        login_outcomes.where(accepted() | (col("message") == BAD_CREDENTIALS)).select(
            col("email_key").alias("email"),
            "ts",
            time_bucket(col("ts"), gap_seconds).alias("slot"),
            accepted().alias("succeeded"),
            col("credential_digest").alias("guess"),
        )
    )
    failures = attempts.where("NOT succeeded")
    bursts = materialize(
        failures.join(
            sessionize_events(failures, gap_seconds).select("email", "slot", "run"),
            ["email", "slot"],
        )
        .groupBy("email", "run")
        .agg(
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            count("*").alias("failures"),
            count_distinct("guess").alias("credentials_tried"),
        )
        .where(col("failures") >= min_failures)
        .drop("run")
    )
    return _with_success_flag(bursts, attempts.where("succeeded"), gap_seconds)


def attribute_orders_to_searches(
    access_log: DataFrame, placed_orders: DataFrame, lookback_seconds: int = 1800
) -> DataFrame:
    """Attribute each order to the customer's last search within ``lookback_seconds`` and aggregate by term."""
    searches = (
        get_logged_searches(access_log)
        .select("access_id", "ts", customer(), "name_term")
        .distinct()
    )
    timeline = with_previous(
        union_by_name(
            searches.dropna(subset="email"),
            placed_orders.select(
                "request_id", "ts", customer(), "price", "exact_price"
            ),
        ),
        "email",
        ["ts", asc_nulls_first("request_id"), "access_id"],
        search=when(
            col("access_id").isNotNull(), struct("ts", "access_id", "name_term")
        ),
    )
    exact_value = when(count("exact_price") == count("*"), try_sum("exact_price"))
    conversions = (
        timeline.where(
            col("request_id").isNotNull()
            & (col("ts") <= col("search.ts") + interval_seconds(lookback_seconds))
        )
        .groupBy(col("search.name_term").alias("name_term"))
        .agg(
            count_distinct("search.access_id").alias("converting_searches"),
            count("*").alias("order_count"),
            coalesce(exact_value.cast("double"), F.sum("price")).alias("order_value"),
        )
    )
    search_counts = searches.groupBy("name_term").agg(count("*").alias("searches"))
    return search_counts.join(conversions, "name_term", "left").select(
        "name_term", "searches", *map(or_zero, conversions.columns[1:])
    )


def find_zero_result_searches(access_log: DataFrame, shop: Shop) -> DataFrame:
    """Return logged searches that match no product, with their search and distinct user counts."""
    search_stats = materialize(
        get_logged_searches(access_log)
        .select("access_id", "ts", customer(), *TERM_COLUMNS)
        .distinct()
        .groupBy(*TERM_COLUMNS)
        .agg(
            count("*").alias("searches"),
            count_distinct("email").alias("searchers"),
            F.max("ts").alias("last_at"),
        )
    )
    return search_stats.join(CatalogSearch(search_stats, shop).misses, TERM_COLUMNS)


def _with_success_flag(
    bursts: DataFrame, successes: DataFrame, gap_seconds: int
) -> DataFrame:
    """Flag whether a login succeeded between a burst's start and ``gap_seconds`` after its end.

    That interval is at least one bucket long, so checking each bucket's first and last success is enough.
    """
    success_bounds = successes.groupBy("email", "slot").agg(
        F.min("ts").alias("earliest"), F.max("ts").alias("latest")
    )
    start = col("first_at")
    end = col("last_at") + interval_seconds(gap_seconds)
    overlaps_interval = (col("latest") >= start) & (col("earliest") <= end)
    return (
        bursts.withColumn(
            "slot",
            explode(
                sequence(time_bucket(start, gap_seconds), time_bucket(end, gap_seconds))
            ),
        )
        .join(success_bounds, ["email", "slot"], "left")
        .groupBy(*bursts.columns)
        .agg((count_if(overlaps_interval) > 0).alias("then_succeeded"))
    )
