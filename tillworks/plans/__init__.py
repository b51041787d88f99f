"""End-to-end batch jobs, from source tables to published results.

Every job takes ``(spark, data_dir)`` and returns its main result, with monetary values as doubles.
``data_dir`` contains ``<table>.parquet`` files or is the output directory of an earlier job. Jobs
that only read the catalog and orders also accept the JDBC URL of the source database.

Jobs that publish also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that apply requests read them from ``requests_dir`` if it is
given, so a log can be applied incrementally to the same output. Requests already processed
for that output are skipped.
"""

from tillworks.plans.catalog import (
    approx_lookalike_products,
    catalog_category_upsert,
    catalog_csv_export,
    catalog_duplicate_names,
    catalog_file_records,
    catalog_import,
    catalog_new_links,
    catalog_new_products,
    catalog_record_errors,
    catalog_upload_precheck,
    product_category_lists,
)
from tillworks.plans.copies import deleted_account_erasure, snapshot_change_feed
from tillworks.plans.customers import (
    approx_active_users,
    customer_cohort_retention,
    customer_sessions,
    customer_value_summary,
    orders_without_account,
    search_to_order_attribution,
    wallet_linked_customers,
)
from tillworks.plans.lifecycle import (
    apply_deliveries,
    apply_payments,
    apply_pickups,
    commands_on_foreign_orders,
    daily_order_backlog,
    delivery_lead_times,
    open_order_aging,
    order_command_precheck,
    order_lifecycle_replay,
    order_stage_history,
    order_state_merge,
)
from tillworks.plans.money import (
    courier_earnings,
    escrow_daily_ledger,
    order_settlement,
)
from tillworks.plans.orders import (
    customer_order_headers,
    order_history_export,
    order_intake,
    order_invoice_lines,
    order_item_errors,
    order_new_lines,
    order_request_items,
    order_verdict,
    orders_to_deliver,
    repeated_order_submissions,
)
from tillworks.plans.predictions import (
    category_demand_forecast,
    category_suggestions,
    customer_segments,
    delivery_time_estimates,
    product_recommendations,
    suspicious_account_scores,
    unpaid_order_risk,
)
from tillworks.plans.quality import (
    escrow_reconciliation,
    order_total_reconciliation,
    rejection_summary,
    request_log_compaction,
    shop_integrity_check,
)
from tillworks.plans.sales import (
    approx_best_sellers,
    approx_category_buyers,
    approx_order_value_quantiles,
    category_rank_by_month,
    category_sales_rollup,
    frequent_product_sets,
    idle_products,
    product_copurchase_rank,
    product_demand_trend,
    product_revenue_classes,
    products_bought_together,
    top_products_per_category,
)
from tillworks.plans.search import (
    categories_by_name,
    category_search,
    product_search,
    products_by_name,
    search_term_corrections,
    searches_without_products,
)

__all__ = [
    "apply_deliveries",
    "apply_payments",
    "apply_pickups",
    "approx_active_users",
    "approx_best_sellers",
    "approx_category_buyers",
    "approx_lookalike_products",
    "approx_order_value_quantiles",
    "catalog_category_upsert",
    "catalog_csv_export",
    "catalog_duplicate_names",
    "catalog_file_records",
    "catalog_import",
    "catalog_new_links",
    "catalog_new_products",
    "catalog_record_errors",
    "catalog_upload_precheck",
    "categories_by_name",
    "category_demand_forecast",
    "category_rank_by_month",
    "category_sales_rollup",
    "category_search",
    "category_suggestions",
    "commands_on_foreign_orders",
    "courier_earnings",
    "customer_cohort_retention",
    "customer_order_headers",
    "customer_segments",
    "customer_sessions",
    "customer_value_summary",
    "daily_order_backlog",
    "deleted_account_erasure",
    "delivery_lead_times",
    "delivery_time_estimates",
    "escrow_daily_ledger",
    "escrow_reconciliation",
    "frequent_product_sets",
    "idle_products",
    "open_order_aging",
    "order_command_precheck",
    "order_history_export",
    "order_intake",
    "order_invoice_lines",
    "order_item_errors",
    "order_lifecycle_replay",
    "order_new_lines",
    "order_request_items",
    "order_settlement",
    "order_stage_history",
    "order_state_merge",
    "order_total_reconciliation",
    "order_verdict",
    "orders_to_deliver",
    "orders_without_account",
    "product_category_lists",
    "product_copurchase_rank",
    "product_demand_trend",
    "product_recommendations",
    "product_revenue_classes",
    "product_search",
    "products_bought_together",
    "products_by_name",
    "rejection_summary",
    "repeated_order_submissions",
    "request_log_compaction",
    "search_term_corrections",
    "search_to_order_attribution",
    "searches_without_products",
    "shop_integrity_check",
    "suspicious_account_scores",
    "top_products_per_category",
    "unpaid_order_risk",
    "wallet_linked_customers",
]
