"""Tests that models avoid data leakage, report accurate quality metrics and can be reused once saved."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import estimates
from tests.support.one_by_one import ReferenceShop
from tests.support.results import run_concurrently, get_selected_cases
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    sample_shop_dir,
    to_tuples,
    write_shop,
)
from tillworks import plans
from tillworks.models.forecast import backtest_forecast
from tillworks.models.recommender import cluster_customers
from tillworks.models.suspicion import compute_suspicion_scores
from tillworks.schemas import TABLES
from tillworks.sources.warehouse import Warehouse, open_shop


@pytest.fixture(scope="module")
def shop():
    return ReferenceShop(sample_shop_dir("sf0.01"))


def copy_shop_with_changes(shop, folder, **changes) -> str:
    """Copy the shop to ``folder``, updating each row with the values returned by ``changes[table](row)``."""
    tables = {
        table: [
            tuple((vars(row) | changes.get(table, lambda _: {})(row)).values())
            for row in getattr(shop, table)
        ]
        for table in TABLES
    }
    return write_shop(folder, **tables)


def get_irrelevant_changes(shop, job: str) -> dict:
    latest_date = max(order.created_at for order in shop.shop_orders).date()

    def get_recent_order_keys(days, key):
        return {
            getattr(order, key)
            for order in shop.shop_orders
            if latest_date - order.created_at.date() < timedelta(days)
        }

    holdout_order_ids = get_recent_order_keys(14, "id")
    scored_contracts = get_recent_order_keys(90, "contract")
    order_line_changes = {
        "order_lines": lambda line: (
            {"product_id": 7, "quantity": 99}
            if line.order_id in holdout_order_ids
            else {}
        )
    }
    return {
        "product_recommendations": order_line_changes,
        "category_demand_forecast": order_line_changes,
        "unpaid_order_risk": {
            "escrows": lambda escrow: (
                {"paid": not escrow.paid} if escrow.contract in scored_contracts else {}
            )
        },
        "category_suggestions": {"product_categories": lambda link: {"category_id": 1}},
        "delivery_time_estimates": {
            "order_commands": lambda command: (
                {"signer": None} if command.kind == "deliver" else {}
            )
        },
    }[job]


@pytest.fixture(scope="module")
def runs(request, spark, shop, tmp_path_factory):
    folder = tmp_path_factory.mktemp("models")

    def run_job_twice(job):
        output_dir = str(folder / job)
        original_df = getattr(plans, job)(spark, shop.folder, output_dir)
        warehouse = Warehouse(spark, output_dir)
        modified_shop_dir = copy_shop_with_changes(
            shop, folder / f"{job}_input", **get_irrelevant_changes(shop, job)
        )
        options = {"relearn": True} if job == "unpaid_order_risk" else {}
        return (
            original_df,
            warehouse,
            getattr(plans, job)(spark, modified_shop_dir, output_dir, **options),
        )

    return run_concurrently(run_job_twice, get_selected_cases(request, "job"))


@pytest.mark.parametrize(
    ("job", "truth"),
    [
        ("product_recommendations", []),
        ("category_demand_forecast", ["actual_units"]),
        ("unpaid_order_risk", ["unpaid"]),
    ],
)
def test_held_out_rows_do_not_influence_predictions(runs, job, truth):
    original_df, _, rerun_df = runs[job,].result()
    assert_same_rows(original_df.drop(*truth), rerun_df.drop(*truth))


@pytest.mark.parametrize(
    ("job", "truth"),
    [("category_suggestions", []), ("delivery_time_estimates", ["actual_hours"])],
)
def test_saved_model_scores_without_training_data(runs, job, truth):
    original_df, _, rerun_df = runs[job,].result()
    assert_same_rows(original_df.drop(*truth), rerun_df.drop(*truth))


@pytest.mark.parametrize(
    ("job", "table", "figures"),
    [
        ("product_recommendations", "recommendations", ["hits", "baseline_hits"]),
        ("category_demand_forecast", "demand_forecast", ["error", "baseline_error"]),
        (
            "category_suggestions",
            "category_suggestions",
            ["hit_rate * records", "baseline_hit_rate * records"],
        ),
        ("unpaid_order_risk", "order_risks", ["auc"]),
    ],
)
def test_published_quality_metrics_match_reference(runs, shop, job, table, figures):
    result_df, warehouse, _ = runs[job,].result()
    assert_same_rows(
        warehouse.read(f"{table}_quality").selectExpr(*figures),
        [getattr(estimates, job)(shop, to_tuples(result_df))],
    )


@pytest.mark.parametrize("job", ["delivery_time_estimates"])
def test_courier_aware_estimates_outperform_median_baseline(runs, job):
    metrics = runs[job,].result()[1].read("delivery_estimates_quality").first()
    assert metrics.error < 0.9 * metrics.baseline_error


def test_reseller_is_clustered_using_all_purchases(spark):
    # Even and odd customers buy from separate halves of the catalog; customer 0 buys their whole half.
    purchases_df = spark.range(54_000).selectExpr(
        "if(id < 24000, 0, id % 100) AS customer", "pmod(hash(id), 12000) AS item"
    )
    purchases_df = purchases_df.selectExpr(
        "string(customer) AS email", "2 * item + customer % 2 AS product_id"
    ).distinct()
    clusters = dict(cluster_customers(purchases_df).collect())
    assert clusters.keys() == set(map(str, range(100)))
    assert {
        int(email) % 2
        for email, cluster in clusters.items()
        if cluster == clusters["0"]
    } == {0}


def run_forecast_backtest(spark, folder, lines):
    """Backtest the forecast on 300 days with one order each, given ``lines`` of (day, product/category id, units)."""
    shop_dir = write_shop(
        folder,
        categories=[(key, f"Category {key}") for key in (1, 2)],
        products=[(key, f"Product {key}", Decimal(1)) for key in (1, 2)],
        product_categories=[(key, key, key) for key in (1, 2)],
        shop_orders=[
            (
                day,
                Decimal(1),
                "COMPLETE",
                timestamp_at(day * 86400),
                "ann@shop.xq",
                f"0x{day}",
            )
            for day in range(300)
        ],
        order_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
    )
    return (
        backtest_forecast(open_shop(spark, shop_dir))
        .toPandas()
        .set_index("category_id")
    )


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    rng, lines = random.Random(9), []
    for day in range(300):
        lines += [(day, 1, rng.randint(70, 130))] * (day % 7 in (0, 2, 4)) + [
            (day, 2, rng.randint(3, 7))
        ]
    forecasts = run_forecast_backtest(spark, tmp_path, lines)
    abs_errors = (
        forecasts[["forecast_units", "baseline_units"]]
        .sub(forecasts.actual_units.astype(float), axis=0)
        .abs()
    )
    assert abs_errors.forecast_units[1].sum() < abs_errors.baseline_units[1].sum()
    assert forecasts.forecast_units.groupby(
        "category_id"
    ).sum().tolist() == pytest.approx([600, 70], rel=0.1)


def test_forecast_uses_old_order_history(spark, tmp_path):
    lines = [(day, 1, 40) for day in range(100)] + [(day, 2, 5) for day in range(300)]
    assert run_forecast_backtest(spark, tmp_path, lines).forecast_units[1].sum() > 0


def test_suspicion_score_reflects_failure_rate_not_volume(spark):
    typical_rows = [(f"user{i}@shop.xq", "failed_logins", 10, i % 3) for i in range(60)]
    outlier_rows = [
        ("busy@shop.xq", "failed_logins", 100_000, 10_000),
        ("guessed@shop.xq", "failed_logins", 40, 39),
    ]
    signals_df = spark.createDataFrame(
        typical_rows + outlier_rows, "email string, signal string, tries long, bad long"
    )
    scores = {row.email: row for row in compute_suspicion_scores(signals_df).collect()}
    assert max(scores.values(), key=lambda row: row.score).email == "guessed@shop.xq"
    assert scores["guessed@shop.xq"].main_signal == "failed_logins"
    assert scores["busy@shop.xq"].score == 0
