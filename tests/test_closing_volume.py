"""Tests that closing a period shuffles only the rows affected by its requests, not the full tables."""

import random
from decimal import Decimal

import pytest
from tests.support.tables import assert_same_rows, timestamp_at, write_shop
from tillworks import plans
from tillworks.operators import joins

# All addresses, emails, keys and passphrases here are synthetic test data.
OWNER, CUSTOMER, NOBODY = (f"0x{digit * 40}" for digit in "120")


@pytest.mark.parametrize("words", [1, 16, 1 << 20])
def test_bloom_filter_loses_no_rows_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    table_keys = [None, 1, 3, *range(-500, 500)]
    batch_keys = [None, 3, *range(-300, 900, 3)]
    table_df = spark.createDataFrame(zip(table_keys), "id long")
    batch_df = spark.createDataFrame(zip(batch_keys), "id int")
    unmatched_rows = [
        (key,) for key in table_keys if key is None or key not in batch_keys
    ]
    assert_same_rows(joins.bloom_anti_join(table_df, batch_df, ["id"]), unmatched_rows)
    assert {
        row.id
        for row in joins.bloom_filter_by_keys(table_df, batch_df, ["id"]).collect()
    } >= set(table_keys) & set(batch_keys)


def test_distinct_requests_with_same_id_are_priced_separately(spark, tmp_path):
    body = '{"requests": [{"id": 1, "quantity": 1}, {"id": 1, "quantity": %d}], "address": "%s"}'
    requests = [
        (1, timestamp_at(0), timestamp_at(0), email, body % (units, CUSTOMER))
        for email, units in (("a@shop.xq", 2), (None, 4))
    ]
    folder = write_shop(
        tmp_path, products=[(1, "Lamp", Decimal(10))], order_requests=requests
    )
    assert_same_rows(
        plans.order_verdict(spark, folder), [(1, None, 2, 30.0), (1, None, 2, 50.0)]
    )
