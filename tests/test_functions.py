"""Tests for column expressions on hand-picked and random text. All malformed input is synthetic."""

import csv
import io
import json
import random
from decimal import Decimal

import duckdb
from pyspark.sql.functions import col, lit, regexp_like, struct, transform, when

from tillworks.functions.checks import is_email
from tillworks.functions.csv_text import split_fields, split_records, unquote
from tillworks.functions.json_values import positive_integer, with_parsed_body
from tillworks.functions.money import parse_price, split_payout
from tillworks.functions.patterns import literal_segments, term_regex
from tillworks.functions.wallets import is_address, wallet


def evaluate(spark, expression, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def parse_csv_column():
    return transform(
        split_records("text"), lambda record: transform(split_fields(record), unquote)
    )


def test_price_parsing(spark):
    valid = {
        " 1.5 ": "1.5",
        "+.5": "0.5",
        "7.": "7",
        "1.25E+2": "125",
        "0.0000005": "0.000001",
        "1." + "0" * 60 + "1": "1",
    }
    invalid = [
        "",
        "0",
        "-1",
        "nan",
        "inf",
        "1e14",
        "99999999999999.9999995",
        "0.0000004",
        "1e-999999999",
        "1f",
        "١",
        "1\n",
    ]
    expected = {text: Decimal(price) for text, price in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, parse_price("text"), expected) == expected


def test_email_validation(spark):
    valid = ["a@b.cd", "Ž_9@A_b.XYZ", "a" * 251 + "@b.cd"]
    invalid = [
        "a.b@c.de",
        "a@b.c.de",
        "a@b1.cd",
        "a@b.c",
        "a@b.cdef",
        "a@ž.cd",
        "a@b.cd\n",
        " a@b.cd",
        "a" * 252 + "@b.cd",
    ]
    assert evaluate(spark, is_email("text"), valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_wallet_validation_and_normalization(spark):
    digits = "aB" * 20
    expected = dict.fromkeys([digits, f"0x{digits}", f"0X{digits}"], "ab" * 20)
    expected |= dict.fromkeys(
        [None, "", digits[1:], f"{digits}\n", f" {digits}", f"0x0x{digits}", "g" * 40]
    )
    assert (
        evaluate(spark, when(is_address(col("text")), wallet("text")), expected)
        == expected
    )


def test_owner_payout_is_computed_after_deducting_courier_share(spark):
    def compute_shares(amount, **options):
        return tuple(
            spark.range(1)
            .select(*split_payout(lit(amount).cast("bigint"), **options).values())
            .first()
        )

    assert compute_shares(1003) == (200, 642, 161)
    assert compute_shares(1003, owner_takes_rest=True) == (200, 803, 0)
    assert compute_shares(4) == (0, 3, 1)
    assert sum(compute_shares(2**63 - 1)) == 2**63 - 1


def test_json_integer_parsing_and_missing_keys(spark):
    id_cases = {"7": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "0", "-1", "null", '"7"', "7.0", "7e0", "true", "[7]"]
    )
    expected = {
        f'{{"id": {value}}}': (True, number) for value, number in id_cases.items()
    }
    expected |= {'{"id": "x", "id": 3}': (True, 3), ' {"\\u0069d"\n:4} ': (True, 4)}
    bodies_without_id = [
        None,
        "",
        '{"ID": 1}',
        '{"x": {"id": 1}}',
        '[{"id": 1}]',
        '{"id": 1} x',
        '{"id": 1},1] ',
        "{'id': 1}",
    ]
    expected |= dict.fromkeys(bodies_without_id, (False, None))
    parsed_df = with_parsed_body(
        spark.createDataFrame([(body,) for body in expected], "body string"),
        "struct<id: variant>",
    )
    value = col("json.id")
    assert (
        dict(
            parsed_df.select(
                "body", struct(value.isNotNull(), positive_integer(value))
            ).collect()
        )
        == expected
    )


def test_csv_parsing_matches_standard_library(spark):
    rng, expected = random.Random(2), {}
    while len(expected) < 3000:
        text = "".join(
            rng.choices(
                ["a", "🎁", " ", ",", ",", '"', '""', "\n", "\r\n"], k=rng.randrange(14)
            )
        )
        try:
            expected[text] = list(
                csv.reader(io.StringIO(text, newline=""), strict=True)
            )
        except csv.Error:
            continue
    assert evaluate(spark, parse_csv_column(), expected) == expected


def test_csv_parsing_preserves_data_with_unclosed_quotes(spark):
    expected = {'a,"b\nc': [["a", '"b'], ["c"]], '"a"b,c\rd': [["ab", "c\rd"]]}
    assert evaluate(spark, parse_csv_column(), expected) == expected


def test_csv_parsing_handles_very_long_fields(spark):
    field = 'x",\n' * 200_000
    buffer = io.StringIO()
    csv.writer(buffer).writerow([field, "y" * 500_000])
    assert evaluate(spark, parse_csv_column(), [buffer.getvalue()]) == {
        buffer.getvalue(): [[field, "y" * 500_000]]
    }


def test_term_regex_matches_sql_like_semantics(spark):
    rng = random.Random(3)

    def generate_text(length_limit):
        return "".join(rng.choices("aab%_\\.*\n🎁$[", k=rng.randrange(length_limit)))

    pairs = sorted({(generate_text(5), generate_text(8)) for _ in range(6000)})
    like_query = "SELECT (pair ->> 1) LIKE '%' || (pair ->> 0) || '%' ESCAPE '\\' FROM unnest(?::JSON[]) AS t(pair)"
    expected = {
        pair: row[0]
        for pair, row in zip(
            pairs, duckdb.execute(like_query, [list(map(json.dumps, pairs))]).fetchall()
        )
    }
    term = col("term")
    df = spark.createDataFrame(pairs, "term string, name string")
    actual_df = df.withColumns(
        {"fits": regexp_like("name", term_regex(term)), "runs": literal_segments(term)}
    )
    for row in actual_df.collect():
        assert row.fits == expected[row.term, row.name]
        assert not row.fits or all(segment in row.name for segment in row.runs)


def test_term_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    is_match = regexp_like("text", term_regex(lit("a%" * 40 + "b")))
    assert evaluate(spark, is_match, ["a" * 250]) == {"a" * 250: False}
