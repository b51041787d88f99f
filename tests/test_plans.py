"""Tests for the physical plans that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tests.support.tables import timestamp_at
from tillworks.operators.catalog import with_joined_categories
from tillworks.operators.joins import skew_join, filter_by_keys
from tillworks.session import (
    run_concurrently,
    materialize,
    configure_session,
    short_lived_intermediates,
)
from tillworks.sources.changes import Append, Upsert
from tillworks.sources.files import HadoopFileSystem
from tillworks.sources.warehouse import Warehouse


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_skew_join_splits_skewed_partition_unlike_plain_join(spark, final_plan):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 9 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    summary_df = df.groupBy("key").agg(F.min("value").alias("smallest"))

    def has_skew_split(joined_df) -> bool:
        return "skew=true" in final_plan(
            joined_df.groupBy("key").agg(count_if(expr("value > smallest")))
        )

    assert has_skew_split(skew_join(df, summary_df, "key"))
    assert not has_skew_split(df.join(summary_df, "key", "left"))


def test_filter_by_keys_broadcasts_small_batch_without_shuffling_table(
    spark, final_plan
):
    plan = final_plan(
        filter_by_keys(spark.range(5_000_000), materialize(spark.range(3)), "id")
    )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_batch_keys_filter_state_and_ledger_before_any_shuffle(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for start in (0, 500, 900):
        df = spark.range(start, start + 1000)
        warehouse.publish({"states": Upsert(df, ["id"]), "ledger": Append(df)})
    batch_df = materialize(spark.range(0, 3000, 1000))
    for df, table, expected_ids in (
        (filter_by_keys(warehouse.read("states"), batch_df, "id"), "states", [0, 1000]),
        (warehouse.unseen(batch_df, "ledger", "id"), "ledger", [2000]),
    ):
        assert sorted(row.id for row in df.collect()) == expected_ids
        (ancestors,) = get_scan_ancestors(
            df._jdf.queryExecution().executedPlan().initialPlan(), f"/data/{table}/"
        )
        assert [
            node for node in ancestors if re.search("Join|Exchange|Aggregate", node)
        ][-1] == "BroadcastHashJoin"


def get_scan_ancestors(node, path: str, ancestors: tuple = ()) -> list[tuple]:
    """Return the ancestor node names, root first, for each scan of files under ``path`` in a physical plan."""
    if node.nodeName().startswith("Scan parquet"):
        return [ancestors] if path in node.relation().inputFiles()[0] else []
    children = (node.children().apply(i) for i in range(node.children().size()))
    return [
        chain
        for child in children
        for chain in get_scan_ancestors(child, path, (*ancestors, node.nodeName()))
    ]


def test_cleanup_removes_only_batch_scoped_intermediates(spark):
    retained_file = materialize(spark.range(1)).inputFiles()[0]
    with short_lived_intermediates(spark):
        (temp_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(1)).inputFiles()[0]
        )
    assert HadoopFileSystem(spark, retained_file).exists(
        retained_file
    ) and not HadoopFileSystem(spark, temp_file).exists(temp_file)
