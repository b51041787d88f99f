"""Tests for row numbers, running totals and as-of values, with keys that span multiple partitions."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support.tables import assert_same_rows
from tillworks.operators.ordering import (
    with_position,
    with_previous,
    with_running_totals,
)

SCHEMA = "key string, turn int, value decimal(20,6)"


@pytest.fixture
def rows():
    rng = random.Random(1)
    keys = rng.choices(["a", "b", "hot", "y", "z"], [1, 1, 12, 1, 3], k=400)
    return [
        (key, seq, Decimal(seq) / 8 if rng.random() < 0.02 else None)
        for seq, key in enumerate(keys)
    ]


def test_positions_follow_sort_order_across_partitions(sliced_spark, rows):
    numbered_df = with_position(
        sliced_spark.createDataFrame(rows, SCHEMA), ["key", desc("turn")], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert_same_rows(
        numbered_df, [(*row, position) for position, row in enumerate(sorted_rows, 1)]
    )


def test_positions_restart_for_each_key(sliced_spark, rows):
    numbered_df = with_position(
        sliced_spark.createDataFrame(rows, SCHEMA), ["turn"], "place", within="key"
    )
    assert_same_rows(
        numbered_df,
        [
            (*row, sum(other[0] == row[0] for other in rows[: row[1] + 1]))
            for row in rows
        ],
    )


def test_running_totals_are_exact(sliced_spark):
    rows = [("a", seq, Decimal("0.000001") * (seq - 150) ** 3) for seq in range(400)]
    totals_df = with_running_totals(
        sliced_spark.createDataFrame(rows, SCHEMA),
        ["turn"],
        total=col("value"),
        count=lit(1),
    )
    expected = zip(accumulate(row[2] for row in rows), range(1, 401))
    assert [
        (row.total, row["count"]) for row in totals_df.orderBy("turn").collect()
    ] == list(expected)


def test_previous_value_is_forward_filled_across_all_null_partitions(
    sliced_spark, rows
):
    filled_df = with_previous(
        sliced_spark.createDataFrame(rows, SCHEMA),
        "key",
        ["turn"],
        last_value=col("value"),
        last_turn=col("turn"),
    )
    expected, last_values, last_seqs = [], {}, {}
    for key, seq, value in rows:
        expected.append((key, seq, value, last_values.get(key), last_seqs.get(key)))
        last_values[key], last_seqs[key] = (
            last_values.get(key) if value is None else value
        ), seq
    assert_same_rows(filled_df, expected)
