"""Snapshot data quality checks. Files enforce no key constraints, and no transaction spans the database and blockchain."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from tillworks.functions.columns import or_zero
from tillworks.functions.money import line_total_as_double
from tillworks.functions.times import date_of, interval_seconds
from tillworks.functions.wallets import normalize_courier_address
from tillworks.operators import catalog
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.schemas import COMPLETE, PENDING, ROLES, STATUSES, get_key_column
from tillworks.sources.tables import Shop

# Stored totals have six significant digits, so allow this much rounding error.
TOTAL_TOLERANCE = Decimal("0.1")
LATE_AFTER_SECONDS = 600

INTEGRITY_RULES = {
    "order_lines": {
        "line_order": "has_order IS NULL",
        "line_product": "has_product IS NULL",
        "line_quantity": "quantity <= 0",
    },
    "product_categories": {
        "link_product": "has_product IS NULL",
        "link_category": "has_category IS NULL",
        "link_repeated": "id > first_id",
    },
    "products": {
        "product_price": "price <= 0",
        "product_name": "id > first_id",
        "product_unlinked": "has_link IS NULL",
    },
    "shop_orders": {
        "order_status": f"status NOT IN {STATUSES}",
        "order_lines_lost": "price > 0 AND has_line IS NULL",
    },
    "accounts": {"account_role": f"role_name NOT IN {ROLES}"},
}


def integrity_violations(shop: Shop) -> DataFrame:
    """Return one row per rule violation: rule_name, table_name and the offending row's key as a string."""
    lines_df = _with_exists_flag(
        shop.order_lines, "order_id", shop.shop_orders.select("id"), "has_order"
    )
    links_df = _with_first_id(shop.product_categories, ["product_id", "category_id"])
    links_df = _with_exists_flag(
        links_df, "category_id", shop.categories.select("id"), "has_category"
    )
    products_df = _with_first_id(
        shop.products.withColumn("name_key", lower("name")), ["name_key"]
    )
    dfs_by_table = {
        "order_lines": _with_exists_flag(
            lines_df, "product_id", shop.products.select("id"), "has_product"
        ),
        "product_categories": _with_exists_flag(
            links_df, "product_id", shop.products.select("id"), "has_product"
        ),
        "products": _with_exists_flag(
            products_df,
            "id",
            shop.product_categories.select("product_id").distinct(),
            "has_link",
        ),
        "shop_orders": _with_exists_flag(
            shop.shop_orders,
            "id",
            shop.order_lines.select("order_id").distinct(),
            "has_line",
        ),
        "accounts": shop.accounts,
    }
    return union_by_name(
        *(
            dfs_by_table[table].select(
                _explode_matching_conditions(
                    {name: expr(rule) for name, rule in rules.items()}
                ).alias("rule_name"),
                lit(table).alias("table_name"),
                col(get_key_column(table)).cast("string").alias("row_key"),
            )
            for table, rules in INTEGRITY_RULES.items()
        )
    )


def summarize_integrity(shop: Shop, violations_df: DataFrame) -> DataFrame:
    """Count the rows checked and the violations found for every rule."""

    def count_checked_rows(table: str) -> DataFrame:
        row_count_df = getattr(shop, table).agg(count("*").alias("checked"))
        return row_count_df.withColumn(
            "rule_name", explode(lit(list(INTEGRITY_RULES[table])))
        )

    checked_counts_df = union_by_name(*map(count_checked_rows, INTEGRITY_RULES))
    violation_counts_df = violations_df.groupBy("rule_name").agg(
        count("*").alias("violations")
    )
    return checked_counts_df.join(violation_counts_df, "rule_name", "left").select(
        "rule_name", "checked", or_zero("violations")
    )


def find_escrow_mismatches(shop: Shop) -> DataFrame:
    """Reconcile orders with escrows, returning one row per contract and mismatch type."""
    status, paid = col("status"), col("paid")
    is_shipped = status.isin(PENDING, COMPLETE)
    # Comparisons with the missing side of an unmatched contract evaluate to null, so they are not reported.
    has_courier = when(
        paid.isNotNull(), normalize_courier_address("courier_address").isNotNull()
    )
    mismatch_conditions = {
        "order_without_escrow": paid.isNull(),
        "escrow_without_order": status.isNull(),
        "shipped_unpaid": is_shipped & ~paid,
        "courier_mismatch": is_shipped != has_courier,
        "ended_mismatch": col("ended") != (status == COMPLETE),
        "wrong_amount": paid & (col("amount") != ceil("price")),
    }
    return shop.shop_orders.join(shop.escrows, "contract", "full").select(
        "contract",
        _explode_matching_conditions(mismatch_conditions).alias("problem"),
        col("id").alias("order_id"),
        "status",
        "amount",
    )


def find_total_mismatches(shop: Shop) -> DataFrame:
    """Return orders whose stored total differs from the sum of their lines, or that reference a missing product."""
    line_value = try_multiply("price", "quantity")
    line_totals_df = (
        shop.order_lines.join(catalog.products(shop), "product_id", "left")
        .groupBy("order_id")
        .agg(
            when(
                count(line_value) == count("price"),
                try_sum(coalesce(line_value, lit(0))),
            ).alias("exact_total"),
            F.sum(line_total_as_double("price", "quantity")).alias("rough_total"),
            count("*").alias("line_count"),
            count_if(col("price").isNull()).alias("unpriced_lines"),
        )
    )
    stored_totals_df = shop.shop_orders.select(
        col("id").alias("order_id"), col("price").alias("stored_price")
    )
    # The exact total is null only on decimal overflow, in which case no stored price can match it.
    exact_total = when(col("line_count").isNull(), 0).otherwise(col("exact_total"))
    total = coalesce(exact_total.cast("double"), "rough_total")
    difference = try_subtract("stored_price", exact_total)
    is_mismatch = coalesce(F.abs(difference) > TOTAL_TOLERANCE, lit(True)) | (
        col("unpriced_lines") > 0
    )
    return (
        stored_totals_df.join(line_totals_df, "order_id", "left")
        .where(is_mismatch)
        .select(
            "order_id",
            "stored_price",
            total.alias("line_total"),
            coalesce(difference.cast("double"), col("stored_price") - total).alias(
                "difference"
            ),
            or_zero("line_count"),
            or_zero("unpriced_lines"),
        )
    )


def deduplicate_with_counts(log_df: DataFrame) -> DataFrame:
    """Deduplicate a request log, adding ``log_date`` and each row's occurrence count as ``copies``."""
    return (
        log_df.groupBy(*log_df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("log_date", date_of("ts"))
    )


def summarize_log_health(deduplicated_df: DataFrame) -> DataFrame:
    """Summarize ``deduplicate_with_counts`` output by date: raw, distinct and late row counts and latest arrival."""
    return deduplicated_df.groupBy("log_date").agg(
        F.sum("copies").alias("raw_rows"),
        count("*").alias("kept_rows"),
        count_if(
            col("logged_at") > col("ts") + interval_seconds(LATE_AFTER_SECONDS)
        ).alias("late_rows"),
        F.max("logged_at").alias("last_logged_at"),
    )


def rejection_summary(*outcome_dfs: DataFrame) -> DataFrame:
    """Count outcomes (kind, ts, message) per kind, date and reason, masking line/item numbers and product names."""
    masked_message = regexp_replace(
        "message",
        r"(?s)\AProduct .* already exists\.\z",
        "Product NAME already exists.",
    )
    reason = coalesce(
        regexp_replace(masked_message, r"(line|number) [0-9]+\.\z", "$1 N."),
        lit("accepted"),
    )
    requests_df = union_by_name(
        *(df.select("kind", "ts", "message") for df in outcome_dfs)
    )
    grouped = requests_df.groupBy(
        "kind", date_of("ts").alias("request_date"), reason.alias("reason")
    )
    share = col("requests") / F.sum("requests").over(
        Window.partitionBy("kind", "request_date")
    )
    return grouped.agg(count("*").alias("requests")).withColumn("share", share)


def _with_exists_flag(
    df: DataFrame, join_key: str, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true where ``join_key`` is in ``keys_df``, otherwise null. The keys must be distinct."""
    return df.join(
        keys_df.toDF(join_key).withColumn(flag_col, lit(True)), join_key, "left"
    )


def _with_first_id(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add ``first_id``: the minimum id for each duplicated key, or null if the key is unique."""
    duplicates_df = (
        df.groupBy(*key_cols)
        .agg(F.min("id").alias("first_id"), count("*").alias("uses"))
        .where("uses > 1")
    )
    return skew_join(df, duplicates_df, key_cols)


def _explode_matching_conditions(conditions: dict[str, Column]) -> Column:
    return explode(
        array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        )
    )
