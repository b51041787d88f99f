"""Account anomaly scores for manual review by the shop owner.

Each signal counts total and flagged attempts per email. Its evidence measures how unlikely the flagged
count is at the average per-email rate, so a reseller is not suspicious for high volume alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    log,
    log1p,
    lower,
    struct,
    when,
)

from tillworks.functions.checks import accepted
from tillworks.functions.columns import sum_if
from tillworks.operators import access, customers, lifecycle
from tillworks.operators.accounts import BAD_CREDENTIALS, AccountReplay
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.schemas import PICK_UP
from tillworks.session import run_concurrently, materialize
from tillworks.sources.tables import Shop

SIGNALS = (
    "failed_logins",
    "refused_calls",
    "shared_wallets",
    "rejected_commands",
    "foreign_commands",
)


def compute_account_signals(shop: Shop) -> DataFrame:
    """Count total (``tries``) and flagged (``bad``) attempts per email and signal, from logs and order wallets."""

    def build_auth_signals() -> list[DataFrame]:
        replay = AccountReplay(shop.account_requests, shop.accounts)
        calls = access.authorize_calls(shop.access_log, replay.events)
        logins = replay.logins.where("field_fault IS NULL")
        return [
            _count_attempts("failed_logins", logins, col("message") == BAD_CREDENTIALS),
            _count_attempts("refused_calls", calls.dropna(subset="email"), ~accepted()),
        ]

    def build_order_signals() -> list[DataFrame]:
        commands = lifecycle.replay_log(shop).outcomes
        owners = shop.shop_orders.select(
            col("id").alias("order_id"), lower("email").alias("owner")
        )
        commands_with_owner = commands.where(col("kind") != PICK_UP).join(
            owners, "order_id"
        )
        wallets = customers.get_customer_wallets(shop).dropna(subset="wallet")
        return [
            _count_attempts(
                "shared_wallets",
                skew_join(wallets, wallets.groupBy("wallet").count(), "wallet"),
                col("count") > 1,
            ),
            _count_attempts("rejected_commands", commands, ~accepted()),
            _count_attempts(
                "foreign_commands", commands_with_owner, lower("email") != col("owner")
            ),
        ]

    auth_signals, order_signals = run_concurrently(
        shop.accounts.sparkSession, build_auth_signals, build_order_signals
    )
    return union_by_name(*auth_signals, *order_signals)


def compute_suspicion_scores(signals: DataFrame) -> DataFrame:
    """Return each email's anomaly ``score`` (0 is normal), ``main_signal`` and flagged attempt count per signal."""
    signals = materialize(signals)
    rate = col("bad") / col("tries")
    # Weight emails equally so that a single stuck client cannot dominate the baseline rate.
    baseline_rates = signals.groupBy("signal").agg(
        ((F.sum(rate) + 0.5) / (F.count("*") + 1)).alias("usual")
    )
    log_likelihood_ratio = _log_likelihood_term(
        col("bad"), rate / col("usual")
    ) + _log_likelihood_term(col("tries") - col("bad"), (1 - rate) / (1 - col("usual")))
    # Log scaling lets several signals together outweigh one extreme signal.
    evidence = when(rate > col("usual"), log1p(log_likelihood_ratio)).otherwise(0.0)
    # Safe to broadcast: one row per signal.
    scored_signals = signals.join(broadcast(baseline_rates), "signal").withColumn(
        "evidence", evidence
    )
    return scored_signals.groupBy("email").agg(
        F.round(F.sum("evidence"), 6).alias("score"),
        F.max(when(col("evidence") > 0, struct("evidence", "signal")))["signal"].alias(
            "main_signal"
        ),
        *(sum_if(col("signal") == signal, "bad").alias(signal) for signal in SIGNALS),
    )


def _count_attempts(signal: str, attempts: DataFrame, is_flagged: Column) -> DataFrame:
    counts = attempts.groupBy(customers.customer()).agg(
        F.count("*").alias("tries"), count_if(is_flagged).alias("bad")
    )
    return counts.withColumn("signal", lit(signal))


def _log_likelihood_term(count: Column, ratio: Column) -> Column:
    """Return one term of a binomial log-likelihood ratio."""
    return when(count > 0, count * log(ratio)).otherwise(0.0)
