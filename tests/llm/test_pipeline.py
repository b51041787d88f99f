"""Test each pipeline stage on the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    create_edge_case_documents_df,
)
from tests.support.results import run_concurrently
from tests.support.tables import sample_shop_dir, to_tuples
from tillworks.llm.queries import read
from tillworks.session import materialize


def test_each_stage_produces_expected_output(spark, monkeypatch):
    outputs = []

    def capture_output(df):
        outputs.append(materialize(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", capture_output)
    chunks = (
        corpus_pipeline.run(spark, sample_shop_dir("sf0.001")).toArrow().to_pylist()
    )
    assert all(
        df.dtypes == read(spark, sample_shop_dir("sf0.001"), "documents").dtypes
        for df in outputs[:-1]
    )
    filtered, exact_deduped, near_deduped, mixed = (
        to_tuples(df.select("doc_id", "text")) for df in outputs[:-1]
    )

    assert all(
        (label.doc_id in dict(filtered)) == label.quality
        for label in read_sample_rows("labels")
    )
    assert dict(exact_deduped).keys() == {
        keep_id for _, keep_id, _ in brute_force.duplicate_groups(dict(filtered))
    }
    assert dict(near_deduped).keys() == {
        group_id
        for _, _, group_id in brute_force.near_duplicate_groups(dict(exact_deduped), 5)
    }
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(
        chunk["doc_id"] for chunk in chunks if not chunk["start"]
    ) == Counter(doc_id for doc_id, _ in mixed)
    assert max(brute_force.sequence_lengths(chunks)) <= 4096


@pytest.mark.parametrize("empty", [False, True])
def test_each_stage_handles_edge_cases_and_empty_input(spark, empty):
    docs = (
        create_documents_df(spark, [])
        if empty
        else create_edge_case_documents_df(
            spark, EDGE_CASE_TEXTS | {20: "long text " * 150_000}
        )
    )
    stages = dict(corpus_pipeline.STAGES)
    futures = run_concurrently(
        lambda name: stages[name](spark, docs, sample_shop_dir("sf0.001")).toArrow(),
        zip(stages),
    )
    *filtered, mixed, packed = (futures[name,].result() for name in stages)
    for table in filtered:
        ids = table["doc_id"].to_pylist()
        assert (
            table.column_names == docs.columns
            and len(ids) == len(set(ids) - {None})
            and bool(ids) != empty
        )
    assert mixed.column_names == docs.columns and bool(len(mixed)) != empty
    assert packed["start"].to_pylist().count(0) == docs.count()
