"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.tables import read_rows, sample_shop_dir

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "row size score kept rank length start copies count label digest bucket origin position _salt".split()

EDGE_CASE_TEXTS = {
    -(2**62): "the same five words here",
    1: None,
    2: "",
    3: " \t\r\n\x0b\x0c",
    4: "THE same  five\nwords here",
    5: "the same five words here ",
    6: "É é no break 雲🎁 \x00 <|endoftext|>",
    7: "one",
    8: "x" * 3000,
    9: "again " * 500,
    10: "zzz wins over the other rows with this id",
    2**62: "the same\tfive words here",
}
# Rows that add no document to EDGE_CASE_TEXTS: exact duplicates, texts dropped when deduplicating by id, and a null id.
DUPLICATE_AND_NULL_ID_ROWS = [
    (7, "one"),
    (1, None),
    (10, "aaa loses"),
    (10, None),
    (None, "nobody's text"),
]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, rows) -> DataFrame:
    """Create a DataFrame from a dictionary of id to text, or from ``(id, text[, source])`` tuples."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def create_edge_case_documents_df(spark, texts: dict) -> DataFrame:
    """Create a DataFrame from ``texts``, adding duplicate rows, a null id and conflicting columns.

    ``texts`` must include ``EDGE_CASE_TEXTS``.
    """
    return with_conflicting_columns(
        create_documents_df(spark, [*texts.items(), *DUPLICATE_AND_NULL_ID_ROWS])
    )


def read_sample_rows(table: str, scale: str = "sf0.001") -> list:
    return read_rows(sample_shop_dir(scale), table)


def read_sample_texts(scale: str = "sf0.001") -> dict:
    return {row.doc_id: row.text for row in read_sample_rows("documents", scale)}
