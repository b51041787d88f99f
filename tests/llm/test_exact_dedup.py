"""Test exact deduplication against a reference that groups normalised texts in a dictionary."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support.tables import assert_same_rows
from tillworks.llm.exact_dedup import (
    _apply_bloom_filter,
    drop_duplicates,
    duplicate_groups,
)

LONG_TEXT = "word " * 300_000
TEXTS = EDGE_CASE_TEXTS | {
    20: f"{LONG_TEXT}a",
    21: f"{LONG_TEXT}b",
    22: f"{LONG_TEXT}\na",
    23: "two",
    24: " ",
}
TEXTS |= dict.fromkeys(range(100, 400), "a text with\r\nmany copies")


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_distinguishes_texts_with_same_length_and_prefix(spark, filter_words):
    groups_df = duplicate_groups(
        create_edge_case_documents_df(spark, TEXTS), filter_words=filter_words
    )
    assert_same_rows(groups_df, brute_force.duplicate_groups(TEXTS))


def test_small_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs = spark.range(-20_000, 20_000).toDF("doc_id")
    filtered_df = _apply_bloom_filter(
        docs, docs.where("doc_id % 4 = 0"), filter_words=1000
    )
    counts = dict(filtered_df.groupBy(filtered_df.doc_id % 4 == 0).count().collect())
    assert counts[True] == 10_000 and counts[False] < 0.1 * 30_000


def test_keeps_first_document_per_group_and_preserves_columns(spark):
    docs = create_edge_case_documents_df(spark, EDGE_CASE_TEXTS)
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    keep_ids = {
        keep_id for _, keep_id, _ in brute_force.duplicate_groups(EDGE_CASE_TEXTS)
    }
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in keep_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert duplicate_groups(create_documents_df(spark, [])).isEmpty()
