"""Erasure of deleted users' personal data from orders and logs, preserving all rows and totals."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    struct,
    uuid,
    when,
)

from tillworks.operators.accounts import AccountReplay
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.schemas import DELETE, LOGS, SIGN_UP_KINDS, get_key_column
from tillworks.session import materialize
from tillworks.sources.tables import Shop

PERSONAL_TABLES = ("shop_orders", *LOGS)
_PERSONAL_COLUMNS = ("credential", "forename", "surname")


class Erasure:
    """Pseudonymizes users who have ordered or deleted an account, and have no account after log replay.

    Pseudonyms are random, so only the mapping built here links an email to its pseudonym.
    They share a run-specific prefix, which is used to identify the changed rows afterwards.
    """

    def __init__(self, shop: Shop):
        self._prefix = f"erased-{secrets.token_hex(8)}-"
        events = AccountReplay(
            shop.account_requests, shop.accounts, (*SIGN_UP_KINDS, DELETE)
        ).events
        email_records = union_by_name(
            shop.shop_orders.select("email"),
            shop.accounts.select("email", lit(True).alias("stored")),
            events.select("email", struct("ts", "request_id", "kind").alias("event")),
        )
        has_account = coalesce(
            F.max("event")["kind"] != DELETE, F.max("stored"), lit(False)
        )
        users_to_erase = (
            email_records.groupBy(_email_key())
            .agg(has_account.alias("has_account"))
            .where("NOT has_account")
        )
        # Materialize immediately: a recomputed task would generate different pseudonyms.
        pseudonym = concat(lit(self._prefix), uuid())
        self._people = materialize(
            users_to_erase.select("email_key", pseudonym.alias("pseudonym"))
        )

    def copy_of(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with erased users' emails pseudonymized and their names and credentials set to null."""
        is_retained = col("pseudonym").isNull()
        redacted_columns = {
            column: when(is_retained, col(column))
            for column in _PERSONAL_COLUMNS
            if column in df.columns
        }
        joined = skew_join(df.select("*", _email_key()), self._people, "email_key")
        return joined.withColumns(
            {"email": coalesce("pseudonym", "email"), **redacted_columns}
        ).select(df.columns)

    def changed_rows(self, erased_tables: dict[str, DataFrame]) -> DataFrame:
        """Return each changed (table, ID) with its row count, pseudonym and that user's total changed IDs."""
        row_ids = (
            df.select(
                lit(table).alias("table_name"),
                col(get_key_column(table)).alias("row_id"),
                "email",
            )
            for table, df in erased_tables.items()
        )
        changed = (
            union_by_name(*row_ids)
            .where(col("email").startswith(self._prefix))
            .withColumnRenamed("email", "pseudonym")
        )
        changed = changed.groupBy(changed.columns).agg(count("*").alias("copies"))
        counts_per_user = changed.groupBy("pseudonym").agg(
            count("*").alias("person_rows")
        )
        return skew_join(changed, counts_per_user, "pseudonym").select(
            "table_name", "row_id", "copies", "pseudonym", "person_rows"
        )


def _email_key() -> Column:
    return lower("email").alias("email_key")
