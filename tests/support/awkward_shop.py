"""Generate a small shop dataset in which nearly every row is an edge case.

All data is synthetic, including the credentials, wallets and malformed request bodies.
Values are sampled from short lists so that ties, duplicates and collisions are common.
"""

import csv
import io
import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support.tables import timestamp_at, write_shop

ZERO_ADDRESS = "0x" + "0" * 40
WALLETS = [
    "0x" + "ab" * 20,
    "0X" + "AB" * 20,
    "ab" * 20,
    "0x" + "c1" * 20,
    "12" * 20,
    ZERO_ADDRESS,
]
EMAILS = [
    "ann@shop.xq",
    "Ann@shop.xq",
    "ANN@SHOP.XQ",
    "bo_1@shop.xq",
    "žofie@a_b.xqz",
    "Žofie@a_b.xqz",
    "雲@shop.xq",
    "dee@shop.xq",
]
INVALID_EMAILS = [
    None,
    "",
    " ",
    "a.b@shop.xq",
    "ann@shop.xq\n",
    "ann@sh0p.xq",
    "ann@shop.x",
    "a" * 250 + "@shop.xq",
]
CREDENTIALS = ["made-up-1", "made-up-1 ", "MADE-UP-1", "🎁" * 8]
INVALID_CREDENTIALS = [None, "", "🎁" * 7, "x" * 257]
CATEGORY_NAMES = [
    "",
    "Toys",
    "toys",
    " Toys",
    "50% off",
    "a_b",
    "in\\out",
    'the "best", really',
    "Écru",
    "🎁",
    "ｚ",
    "idle",
]
PRODUCT_NAMES = [
    *(
        "",
        "ab",
        "Lamp",
        "lamp",
        "lamp%",
        "lamp\\",
        "oak table",
        "Oak  Table",
        "100% wool",
        "3\\4 size",
        "v_2",
        "vx2",
    ),
    *(
        "a🎁b",
        "Crème",
        "creme",
        'say "hi", twice',
        "two\nlines",
        "line 5.",
        "(a+)*[",
        "Steel Kettle Classic KT-100 ",
    ),
]
SEARCH_TERMS = [
    None,
    "",
    " ",
    "%",
    "_",
    "__",
    "\\",
    "LAMP",
    "lamp\\",
    "a_b",
    "a🎁",
    "_🎁_",
    "oak%le",
    "0\\%",
    "3\\\\4",
    "3\\4",
    "v\\_2",
]
SEARCH_TERMS += [
    "o_l",
    "crè",
    "(a+)*[",
    "%a+)_[",
    "kettle classic",
    "kettle%classics",
    "toys",
    "n\\\\o",
    "nothing",
    "\\l\\a",
]
PRICES = [
    "1",
    "2.5",
    " 3.25 ",
    "+.5",
    "7.",
    "1e2",
    "0.0000005",
    "99999999999999.999999",
]
INVALID_PRICES = [
    "",
    "0",
    "-1",
    "nan",
    "inf",
    "0.0000004",
    "1e14",
    "1e-999999999",
    "1e999999999999",
    "1,5",
    "1_0",
    "٣",
    "1d",
    "\t1",
]
INVALID_POSITIVE_INTEGERS = [None, 0, -1, "1", 1.0, True, [1], {"id": 1}, 2**63]
INVALID_WALLETS = [
    None,
    "",
    " ",
    12,
    int("12" * 20),
    "ab" * 19,
    "0x0x" + "ab" * 20,
    "ab" * 20 + "\n",
    ["ab" * 20],
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"{}"',
    "{'id': 1}",
    '{"id": 1',
    '{"id": 1,}',
    '{"id": 1} x',
    '{"id": 1}, 2',
    '{"id": 1}]',
]


def write_edge_case_shop(folder, seed: int = 0) -> str:
    rng = random.Random(seed)
    return write_shop(
        folder, **_generate_snapshot_tables(rng), **_generate_request_tables(rng)
    )


def _generate_snapshot_tables(rng: random.Random) -> dict:
    choice = rng.choice
    product_ids = [*range(-1, len(PRODUCT_NAMES) - 2), 2**33]
    emails = EMAILS + [f"guest{i}@shop.xq" for i in range(12)] + ["", " ann@shop.xq"]
    statuses = (
        ["CREATED"] * 5
        + ["PENDING"] * 2
        + ["COMPLETE"] * 4
        + ["complete", "CREATED ", ""]
    )
    prices = [
        Decimal(price)
        for price in ("0", "0.1", "0.100001", "5", "10.000001", "1003", "-2.5")
    ]
    day_offsets = [1, 1, 2, 7, 8, 14, 15, 28, 29, 45, 90, 91, 200, 297]
    orders = [
        (
            order_id,
            choice(prices),
            choice(statuses),
            timestamp_at(choice([0, 9000.5, 86399.999999]))
            - timedelta(choice(day_offsets)),
            choice(emails),
            f"0xc{order_id}",
        )
        for order_id in range(1, 81)
    ]
    escrows = [
        (
            f"0x{choice('cccccccccC')}{i}",
            WALLETS[3],
            choice(WALLETS[:3]) if i <= 60 else f"{choice(range(12)):040x}",
            choice([ZERO_ADDRESS, ZERO_ADDRESS[2:], *WALLETS]),
            rng.random() < 0.4,
            rng.random() < 0.2,
            choice([0, 1, 4, 5, 11, 1003, -7]),
        )
        for i in range(1, 85)
    ]
    return {
        "categories": list(enumerate(CATEGORY_NAMES)),
        "products": [
            (key, name, choice(prices))
            for key, name in zip(product_ids, PRODUCT_NAMES, strict=True)
        ],
        "product_categories": [
            (3 * i, choice([*product_ids, 999]), choice([*range(11), 999]))
            for i in range(45)
        ],
        "shop_orders": orders,
        "order_lines": [
            (
                2 * i,
                choice([*range(1, 70), 999]),
                choice([*product_ids[2:], 1, 1, 1, 2, 2, 3, 999]),
                choice([1, 1, 2, 3, 500, 0, -1]),
            )
            for i in range(280)
        ],
        "escrows": escrows,
        "accounts": [
            (
                email,
                choice(CREDENTIALS[:2]),
                "Made",
                f"Up {i}",
                choice(["owner", "customer", "courier", "Customer"]),
            )
            for i, email in enumerate([*EMAILS[:5], "", "a.b@shop.xq", "idle@shop.xq"])
        ],
    }


def _generate_request_tables(rng: random.Random) -> dict:
    choice = rng.choice

    def sample_value(typical_values: list, edge_cases: list):
        return choice(typical_values) if rng.random() < 0.88 else choice(edge_cases)

    def generate_json_body(**fields) -> str | None:
        pairs = [
            f"{json.dumps(key)}:{choice(['', ' '])}{json.dumps(value)}"
            for key, value in fields.items()
            if rng.random() < 0.96
        ]
        duplicate_key_pairs = (
            [f'"{choice(list(fields))}": 1'] if rng.random() < 0.1 else []
        )
        return sample_value(
            ["{" + ",\n".join(duplicate_key_pairs + pairs) + "} "], INVALID_JSON_OBJECTS
        )

    def generate_log_rows(
        count: int, generate_timestamp, generate_values
    ) -> list[tuple]:
        rows = []
        for event_id in rng.sample(range(3 * count), count):
            ts = generate_timestamp()
            rows.append(
                (
                    event_id,
                    ts,
                    ts
                    + timedelta(
                        seconds=choice(
                            [0, 1, 600, 600.000001, 3600, 3600.5, 200000, -90000]
                        )
                    ),
                    *generate_values(ts),
                )
            )
        return rng.sample(rows + rows[::7], count + len(rows[::7]))

    def generate_catalog_csv() -> str | None:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=choice(["\n", "\r\n"]),
            quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        for _ in range(choice([0, 1, 2, 2, 3])):
            new_name = choice(["Item {}", "item {}", 'Item {}, "new"\r\nmodel']).format(
                rng.randrange(25)
            )
            name = sample_value(
                [new_name],
                [
                    *PRODUCT_NAMES,
                    *["Steel Kettle Classic KT-100", "steel kettle classic kt-1000 "]
                    * 5,
                ],
            )
            categories = "|".join(
                rng.choices(
                    [*CATEGORY_NAMES, "New", "NEW", "Newer", "ÉCRU"],
                    k=choice([1, 2, 3]),
                )
            )
            record = [categories, name, sample_value(PRICES, INVALID_PRICES)]
            writer.writerow(
                record
                if rng.random() < 0.95
                else choice([[], record[:2], [*record, ""]])
            )
        return sample_value(
            [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")],
            [None, 'Toys,24" screen,1\n', "\n"],
        )

    def generate_order_request(_):
        def generate_item():
            fields = {
                "id": sample_value([1, 2, 3, 2**33], [*INVALID_POSITIVE_INTEGERS, 999]),
                "quantity": sample_value([1, 2, 10**12], INVALID_POSITIVE_INTEGERS),
            }
            return sample_value(
                [fields],
                [
                    None,
                    5,
                    json.dumps(fields),
                    {"id": 1},
                    {"ID": 1, "quantity": 1},
                    [fields],
                ],
            )

        items = sample_value(
            [[generate_item() for _ in range(choice([0, 1, 1, 2, 3]))]],
            [None, "[]", {"id": 1, "quantity": 1}],
        )
        return choice(EMAILS), generate_json_body(
            requests=items, address=sample_value(WALLETS, INVALID_WALLETS)
        )

    def generate_order_command(_):
        fields = {
            "id": sample_value([rng.randint(1, 64)], [*INVALID_POSITIVE_INTEGERS, 999]),
            "address": sample_value(WALLETS, INVALID_WALLETS),
        }
        secrets = {
            key: sample_value(["***"], ["", None, 0]) for key in ("keys", "passphrase")
        }
        kind = sample_value(["pay", "pick_up", "deliver"], ["PAY", "cancel"])
        return (
            kind,
            choice(EMAILS),
            generate_json_body(**fields, **secrets),
            sample_value(WALLETS[:3], [None, "", WALLETS[3]]),
        )

    def generate_account_request(_):
        kind = sample_value(
            ["register_customer", "register_courier", "delete", *["login"] * 9],
            ["Login", "register_owner"],
        )
        names = (sample_value(["Made", " "], [None, ""]) for _ in range(2))
        return (
            kind,
            sample_value(EMAILS, INVALID_EMAILS),
            sample_value(CREDENTIALS, INVALID_CREDENTIALS),
            *names,
        )

    def generate_access_event(ts):
        issued_at = sample_value(
            [ts - timedelta(seconds=choice([0, 300, 3600, -5]))],
            [None, ts - timedelta(seconds=3600.000001)],
        )
        route = choice(["/search", "/search", "/order", "/status", "/Search"])
        email = sample_value(EMAILS, [None, "", "guest1@shop.xq"])
        token_role = sample_value(
            ["customer"], [None, "", "Customer", "courier", "customer,owner"]
        )
        required_role = sample_value(["customer"], ["owner", ""])
        return (
            route,
            required_role,
            email,
            token_role,
            issued_at,
            choice(SEARCH_TERMS),
            choice([None, choice(SEARCH_TERMS)]),
        )

    def random_ts_within_hours():
        return timestamp_at(300 * rng.randrange(60) + choice([0, 0, 0.000001]))

    def random_ts_within_weeks():
        return timestamp_at(43200 * rng.randrange(40) + choice([0, 0, 0.000001]))

    def random_ts():
        return choice(
            [random_ts_within_hours, random_ts_within_hours, random_ts_within_weeks]
        )()

    return {
        "catalog_uploads": [
            (upload_id, random_ts_within_weeks(), generate_catalog_csv())
            for upload_id in rng.sample(range(200), 90)
        ],
        "order_requests": generate_log_rows(200, random_ts, generate_order_request),
        "order_commands": generate_log_rows(
            900, random_ts_within_weeks, generate_order_command
        ),
        "account_requests": generate_log_rows(
            700, random_ts_within_hours, generate_account_request
        ),
        "access_log": generate_log_rows(700, random_ts, generate_access_event),
    }
