"""Test the queries on generated tables using their production settings."""

import os
import zlib
from hashlib import sha256
from itertools import cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import read_sample_rows, read_sample_texts
from tests.support.results import run_concurrently, get_selected_cases
from tests.support.tables import assert_same_rows, sample_shop_dir
from tillworks.llm import queries
from tillworks.llm.__main__ import main

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def results(request, spark):
    def run_query(query):
        return getattr(queries, query)(
            spark.newSession(), sample_shop_dir(SCALE)
        ).toArrow()

    return run_concurrently(run_query, get_selected_cases(request, "query"))


@pytest.fixture
def result(results, query):
    return results[query,].result()


@pytest.fixture(scope="module")
def texts():
    return read_sample_texts(SCALE)


def of(query: str):
    return pytest.mark.parametrize("query", [query])


def get_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@of("near_duplicates")
def test_near_duplicates_match_reference(result, texts):
    assert_same_rows(
        result,
        [
            (*row, row[0] == row[2])
            for row in brute_force.near_duplicate_groups(texts, 4)
        ],
    )


@of("repeated_substrings")
def test_repeated_substrings_match_reference(result, texts):
    rows = brute_force.remove_duplicate_substrings(texts, 100)
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in rows
    ]
    assert_same_rows(result, expected)


@of("exact_duplicates")
def test_exact_duplicates_match_reference_sql(result):
    with duckdb.connect() as conn:
        conn.register(
            "documents", pq.read_table(f"{sample_shop_dir(SCALE)}/documents.parquet")
        )
        expected = pa.table(conn.sql(queries.EXACT_DUPLICATES_SQL))
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


@of("embedding_neighbours")
def test_nearest_neighbours_match_reference(result):
    vectors = {
        row.vec_id: row.embedding for row in read_sample_rows("embeddings", SCALE)
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    assert_same_rows(result, brute_force.nearest_neighbours(vectors, query_vectors, 5))


@of("language_model_scores")
def test_trigram_model_outperforms_unigram_baseline_on_held_out_texts(result, texts):
    reference = brute_force.Trigrams(
        (text for doc_id, text in texts.items() if get_fold(doc_id) != 1), strength=1.0
    )
    unigram_scores = result.select(
        ["doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"]
    )
    expected = [
        (
            doc_id,
            get_fold(doc_id) == 1,
            reference.contexts[()],
            *reference.unigram_row(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(unigram_scores, expected)
    held_out = result.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.9


@of("quality_grades")
def test_quality_filter_agrees_with_labels(result, texts):
    predictions = dict(
        zip(result["doc_id"].to_pylist(), result["kept"].to_pylist(), strict=True)
    )
    assert predictions.keys() == texts.keys()
    assert (
        np.mean(
            [
                predictions[label.doc_id] == label.quality
                for label in read_sample_rows("labels", SCALE)
            ]
        )
        > 0.98
    )


@of("toxicity_scores")
def test_predicts_toxicity_on_held_out_texts(result, texts):
    rows = {row["doc_id"]: row for row in result.to_pylist()}
    assert {doc_id: row["held_out"] for doc_id, row in rows.items()} == {
        doc_id: get_fold(doc_id) == 0 for doc_id in texts
    }
    held_out = [
        label
        for label in read_sample_rows("labels", SCALE)
        if get_fold(label.doc_id) == 0
    ]
    assert (
        np.mean([rows[label.doc_id]["predicted"] == label.toxic for label in held_out])
        > 0.95
    )


@of("chat_transcripts")
def test_every_conversation_is_a_transcript_prefix(result):
    conversations = {}
    for turn in sorted(
        read_sample_rows("conversations", SCALE), key=lambda turn: turn.turn
    ):
        conversations[turn.conv_id] = (
            conversations.get(turn.conv_id, "")
            + f"<|im_start|>{turn.role}\n{turn.text}<|im_end|>\n"
        )
    transcripts = set(conversations.values())
    expected = (
        text
        for text in transcripts
        if not any(other.startswith(text) for other in transcripts - {text})
    )
    assert sorted(result["text"].to_pylist()) == sorted(expected)


@of("packed_pieces")
def test_packing_preserves_all_tokens_with_low_padding(result, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = (
            (start, token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        )
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks
        ]
    assert_same_rows(result.drop_columns(["sequence_id", "offset"]), expected)
    lengths = brute_force.sequence_lengths(result.to_pylist())
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


@of("source_mix")
def test_source_mix_is_within_tolerance_of_targets(result):
    sources = result.to_pandas().groupby("source")
    sizes = sources["size"].sum().to_dict()
    targets = brute_force.source_targets(
        sizes, dict(zip(sorted(sizes), cycle((5, 2, 1))))
    )
    assert sources.target.first().to_dict() == pytest.approx(targets)
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()


def test_cli_writes_query_result(spark, tmp_path, texts):
    main(
        [
            "exact_duplicates",
            "--data-dir",
            sample_shop_dir(SCALE),
            "--result-dir",
            str(tmp_path / "groups"),
        ],
        spark,
    )
    assert len(pq.read_table(tmp_path / "groups")) == len(texts)
