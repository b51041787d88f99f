"""End-to-end tests for a small shop, from first upload to reports, with hand-computed expected results.

All people, wallets and credentials are fictitious.
"""

import json
from pathlib import Path

import pytest

from tests.support.tables import assert_same_rows, timestamp_at, write_shop
from tillworks import plans
from tillworks.sources.warehouse import Warehouse

# The sample catalog file: eleven products in seven categories.
CATALOG = """\
Category0,Product0,27.34
Category0,Product1,41.44
Category1|Category2,Product2,29.89
Category2,Product3,37.36
Category6,Product4,13.64
Category3,Product5,26.33
Category5,Product6,20.09
Category4,Product7,47.75
Category4,Product8,15.47
Category0,Product9,41.3
Category0|Category1|Category2,Product10,17.98
"""
EMAIL = "ann@shop.xq"
CUSTOMER = "0x" + "a1" * 20
COURIER = "0x" + "c2" * 20

UPLOADS = [
    (None, "Field file is missing."),
    (
        CATALOG.replace(",29.89", "").replace("41.44", "x"),
        "Incorrect number of values on line 2.",
    ),
    (CATALOG.replace("41.44", "x"), "Incorrect price on line 1."),
    (CATALOG.replace("41.44", "-1.2"), "Incorrect price on line 1."),
    ("", None),
    (CATALOG, None),
    (CATALOG, "Product Product0 already exists."),
    ("New,PRODUCT3,1\nNew,Twice,1\nNew,twice,1", "Product PRODUCT3 already exists."),
]


def build_order_body(*items, address=CUSTOMER):
    return {
        "requests": [dict(zip(["id", "quantity"], item)) for item in items],
        "address": address,
    }


REQUESTS = [
    ({}, "Field requests is missing."),
    (build_order_body(()), "Product id is missing for request number 0."),
    (
        build_order_body((1, 1), (1,)),
        "Product quantity is missing for request number 1.",
    ),
    (build_order_body(("x", 1), ()), "Invalid product id for request number 0."),
    (build_order_body((1, -1)), "Invalid product quantity for request number 0."),
    (
        build_order_body((10**10, 1), address=""),
        "Invalid product for request number 0.",
    ),
    (build_order_body((1, 1), address=""), "Field address is missing."),
    (build_order_body((1, 1), address="home"), "Invalid address."),
    (build_order_body((1, 2), (2, 3)), None),
    (build_order_body((1, 2), (2, 8)), None),
    (build_order_body((5, 22), (7, 22)), None),
    (build_order_body((6, 30)), None),
]


def build_signed_body(order_id):
    return {"id": order_id, "keys": "***", "passphrase": "***"}


COMMANDS = [
    ("pay", {}, CUSTOMER, "Missing order id."),
    ("pay", build_signed_body(10**10), CUSTOMER, "Invalid order id."),
    ("pay", {"id": 1}, CUSTOMER, "Missing keys."),
    ("pay", {"id": 1, "keys": "***"}, CUSTOMER, "Missing passphrase."),
    ("pay", build_signed_body(1), None, "Invalid credentials."),
    ("pay", build_signed_body(1), COURIER, "Insufficient funds."),
    ("pick_up", {"id": 1}, None, "Missing address."),
    ("pick_up", {"id": 1, "address": "0xc2"}, None, "Invalid address."),
    ("pick_up", {"id": 1, "address": COURIER}, None, "Transfer not complete."),
    ("deliver", build_signed_body(1), CUSTOMER, "Invalid order id."),
    ("pay", build_signed_body(1), CUSTOMER, None),
    ("pay", build_signed_body(1), CUSTOMER, "Transfer already complete."),
    ("pick_up", {"id": 1, "address": COURIER}, None, None),
    ("deliver", build_signed_body(1), COURIER, "Invalid customer account."),
    ("pick_up", {"id": 1, "address": COURIER}, None, "Invalid order id."),
    ("deliver", build_signed_body(1), CUSTOMER, None),
    ("deliver", build_signed_body(1), CUSTOMER, "Invalid order id."),
    ("pay", build_signed_body(2), CUSTOMER, None),
    ("pick_up", {"id": 2, "address": "0" * 40}, None, None),
    ("deliver", build_signed_body(2), CUSTOMER, "Delivery not complete."),
]

ACCOUNT_REQUESTS = [
    ("login", EMAIL, "made-up-1", None, None, "Invalid credentials."),
    ("register_customer", None, None, "", None, "Field forename is missing."),
    ("register_customer", None, None, " ", "", "Field surname is missing."),
    ("register_customer", "", None, " ", " ", "Field email is missing."),
    ("register_customer", " ", "", " ", " ", "Field password is missing."),
    ("register_customer", "ann@shop", " ", " ", " ", "Invalid email."),
    ("register_customer", EMAIL, "made", " ", " ", "Invalid password."),
    ("register_customer", EMAIL, "made-up-1", "Ann", "Other", None),
    (
        "register_courier",
        EMAIL.upper(),
        "made-up-2",
        "Ann",
        "Other",
        "Email already exists.",
    ),
    ("login", EMAIL, "made-up-2", None, None, "Invalid credentials."),
    ("login", EMAIL.upper(), "made-up-1", None, None, None),
    ("delete", EMAIL, None, None, None, None),
    ("login", EMAIL, "made-up-1", None, None, "Invalid credentials."),
    ("delete", EMAIL, None, None, None, "Unknown user."),
    ("register_courier", EMAIL, "made-up-2", "Ann", "Again", None),
]


def to_log_rows(rows):
    return [(i, timestamp_at(i), timestamp_at(i), *row) for i, row in enumerate(rows)]


def test_duplicate_from_earlier_upload_is_reported_before_later_in_file_duplicate(
    spark, tmp_path
):
    data_dir = write_shop(
        tmp_path,
        catalog_uploads=[
            (1, timestamp_at(0), "A,Kite,1"),
            (2, timestamp_at(0), "A,kite,1\nA,Ball,1\nA,Ball,1"),
        ],
    )
    assert_same_rows(
        plans.catalog_import(spark, data_dir).select("message"),
        [(None,), ("Product kite already exists.",)],
    )


def read_exported_json(spark, output_dir, name):
    part_files = sorted(
        Path(Warehouse(spark, str(output_dir)).export_path(name)).glob("part-*")
    )
    return [
        json.loads(line)
        for file in part_files
        for line in file.read_text("utf-8").splitlines()
    ]
