"""Authorization decisions for logged calls, based on token expiry, role and revocation history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    contains,
    explode,
    lower,
    struct,
    when,
)

from tillworks.functions.checks import first_failure
from tillworks.functions.times import interval_seconds, time_bucket
from tillworks.operators.accounts import (
    REVOCATION_SECONDS,
    TOKEN_SECONDS,
    revocation_end,
)
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.operators.ordering import with_previous
from tillworks.schemas import DELETE

# The shop's error messages for rejected calls. A role mismatch is reported as a missing token.
MISSING_TOKEN = "Missing Authorization Header"
TOKEN_EXPIRED = "Token has expired"
TOKEN_REVOKED = "Permission denied!"

ALLOWED, UNAUTHORIZED, FORBIDDEN = 200, 401, 403


def authorize_calls(access_log: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate calls and add each call's status ``code`` and ``message``.

    ``events`` holds the accepted registrations and deletions. Calls within a deletion's revocation
    period also get ``deleted_at`` and ``last_event``, as of the call's timestamp.
    """
    calls = access_log.select(
        "access_id", "ts", "route", "required_role", "email", "token_role", "issued_at"
    )
    calls = calls.withColumn("email_key", lower("email"))
    enriched = calls.distinct().join(
        _get_account_history(calls, events), ["email_key", "ts"], "left"
    )

    token_error = first_failure(
        (col("email").isNull() | col("issued_at").isNull(), MISSING_TOKEN),
        (col("ts") > col("issued_at") + interval_seconds(TOKEN_SECONDS), TOKEN_EXPIRED),
        (
            col("token_role").isNull() | ~contains("token_role", "required_role"),
            MISSING_TOKEN,
        ),
    )
    is_revoked = (col("last_event.kind") == DELETE) & (
        col("ts") <= revocation_end(col("deleted_at"))
    )
    code = (
        when(token_error.isNotNull(), UNAUTHORIZED)
        .when(is_revoked, FORBIDDEN)
        .otherwise(ALLOWED)
    )
    return enriched.withColumns(
        {
            "code": code,
            "message": coalesce(token_error, when(is_revoked, TOKEN_REVOKED)),
        }
    )


def find_stale_token_calls(decisions: DataFrame) -> DataFrame:
    """Return allowed calls whose token was issued at or before a deletion of its account."""
    stale_calls = decisions.where(
        (col("code") == ALLOWED) & (col("deleted_at") >= col("issued_at"))
    )
    return stale_calls.select(
        "access_id",
        col("email_key").alias("email"),
        "route",
        "token_role",
        "deleted_at",
        col("last_event.ts").alias("registered_at"),
        col("last_event.role_name").alias("new_role"),
    )


def _get_account_history(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest account event and deletion as of each call made shortly after a deletion.

    Such calls are rare, so filtering to them first keeps most of the log out of the as-of join's sort.
    """
    events = events.withColumnRenamed("email", "email_key")
    is_delete = col("kind") == DELETE
    bucket = time_bucket(col("ts"), REVOCATION_SECONDS)
    revocations = (
        events.where(is_delete)
        .select("email_key", explode(array(bucket, bucket + 1)).alias("slot"))
        .distinct()
    )
    call_times = calls.select("email_key", "ts").distinct().withColumn("slot", bucket)
    timeline = with_previous(
        union_by_name(
            events,
            skew_join(call_times, revocations, ["email_key", "slot"], "left_semi"),
        ),
        "email_key",
        ["ts", asc_nulls_last("request_id")],
        last_event=when(col("kind").isNotNull(), struct("ts", "kind", "role_name")),
        deleted_at=when(is_delete, col("ts")),
    )
    return timeline.where(col("kind").isNull()).select(
        "email_key", "ts", "last_event", "deleted_at"
    )
