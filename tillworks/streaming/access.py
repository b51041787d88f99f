"""Streaming queries over the access log that track refused calls and search trends."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.columns import or_zero
from tillworks.functions.times import interval_seconds
from tillworks.operators.access import ALLOWED, authorize_calls
from tillworks.operators.accounts import REVOCATION_SECONDS
from tillworks.operators.joins import filter_by_keys
from tillworks.operators.search import get_logged_searches
from tillworks.plans.accounts import CHANGE_KINDS, account_changes
from tillworks.session import materialize
from tillworks.sources.changes import Append, Changes, Upsert
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.runner import (
    StreamSetup,
    rows_of,
    start,
    watch,
    watch_together,
)

TREND_WINDOW, TREND_SLIDE = "24 hours", "6 hours"
MAX_LATENESS_SECONDS = 3600


def access_guard_stream(spark: SparkSession, config: StreamSetup) -> StreamingQuery:
    """Append refused calls to ``refused_calls``, applying account deletions and sign-ups as they arrive.

    An account request must arrive in the same micro-batch as the calls that follow it, or in an earlier one.
    Each micro-batch reads all available files, since a file limit could delay account requests.
    """
    stream_df = watch_together(
        spark, replace(config, files_per_batch=None), "access_log", "account_requests"
    )
    return start(stream_df, config, _plan_refused_calls)


def search_trends_stream(spark: SparkSession, config: StreamSetup) -> StreamingQuery:
    """Count search terms per sliding 24-hour window in ``search_trends``; route late events to ``late_searches``."""
    searches_df = get_logged_searches(watch(spark, config, "access_log")).where(
        col("name_term") != ""
    )
    return start(
        searches_df.select("access_id", "ts", "logged_at", "name_term"),
        config,
        _count_searches,
    )


def _plan_refused_calls(warehouse: Warehouse, batch: DataFrame) -> Changes:
    warehouse.stage(
        account_changes(warehouse, rows_of(batch, "account_requests"), CHANGE_KINDS)
    )
    calls_df = rows_of(batch, "access_log")
    lookback_start = calls_df.agg(
        F.min("ts") - interval_seconds(REVOCATION_SECONDS)
    ).scalar()
    events_df = warehouse.read("account_events").where(col("ts") >= lookback_start)
    decisions_df = authorize_calls(
        warehouse.unseen(calls_df, "refused_calls", "access_id"), events_df
    )
    refused_df = decisions_df.where(col("code") != ALLOWED).select(
        "access_id", "ts", "route", "email", "code", "message"
    )
    return {"refused_calls": Append(refused_df)}


def _count_searches(warehouse: Warehouse, batch: DataFrame) -> Changes:
    """Count new searches, deduplicating against ``seen_searches`` so files can arrive out of order."""
    searches_df = materialize(
        warehouse.unseen(batch, "seen_searches", "access_id").distinct()
    )
    is_late = col("logged_at") > col("ts") + interval_seconds(MAX_LATENESS_SECONDS)
    key_columns = ["window_start", "window_end", "name_term"]
    counts_df = materialize(
        searches_df.where(~is_late)
        .groupBy(window("ts", TREND_WINDOW, TREND_SLIDE), "name_term")
        .count()
        .select("window.*", "name_term", "count")
        .toDF(*key_columns, "searches")
    )
    if warehouse.has("search_trends"):
        existing_df = filter_by_keys(
            warehouse.read("search_trends"), counts_df, key_columns
        ).withColumnRenamed("searches", "before")
        total_searches = (col("searches") + or_zero("before")).alias("searches")
        counts_df = materialize(
            counts_df.join(existing_df, key_columns, "left").select(
                *key_columns, total_searches
            )
        )
    return {
        "search_trends": Upsert(counts_df, key_columns),
        "late_searches": Append(searches_df.where(is_late)),
        "seen_searches": Append(searches_df.select("access_id")),
    }
