"""Test Elias-Fano encoding, the trie and the trigram model against list- and dictionary-based references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    random_text,
)
from tests.support.tables import assert_same_rows, to_tuples
from tillworks.llm.elias_fano import EliasFano, PackedIntegers
from tillworks.llm.frames import get_texts_by_id
from tillworks.llm.language_model import TrigramModel
from tillworks.llm.tasks import to_list_array
from tillworks.llm.trie import (
    MAX_MAPPED_FILES,
    QUANTISATION_STEP,
    TrieLevel,
    map_arrays,
    write_arrays,
)
from tillworks.llm.vocabulary import Vocabulary


@settings(database=None, deadline=None)
@given(some.lists(some.integers(-(2**50), 2**50)))
def test_packed_integers_round_trip(values):
    packed = PackedIntegers(PackedIntegers.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@settings(database=None, deadline=None)
@given(
    some.lists(some.integers(0, 3) | some.integers(0, 2**40), min_size=1, max_size=300)
)
def test_elias_fano_round_trip_and_successor_lookup(gaps):
    values = np.cumsum(gaps)
    sequence = EliasFano(EliasFano.encode(values))
    assert (sequence[np.arange(len(values))] == values).all()
    targets = np.concatenate(
        (values, values + 1, np.maximum(values - 1, 0), [0, 2**55])
    )
    indices, is_match = sequence.successor(targets)
    assert (indices == np.searchsorted(values, targets)).all() and (
        is_match == np.isin(targets, values)
    ).all()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(1).integers(0, 128, 50_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 6 + 2.1


def test_memory_mapped_trie_level_finds_only_children_of_given_parent(tmp_path):
    nodes = [(0, 0), (0, 7), (1, 0), (1, 2), (2, 9)]
    trie_dir = f"file:{tmp_path}"
    write_arrays(
        trie_dir, "level", TrieLevel.encode(*np.array(nodes).T, np.linspace(-7, 1, 5))
    )
    level, (parents, words) = TrieLevel(map_arrays(trie_dir, "level")), np.mgrid[
        -1:3, :20
    ].reshape(2, -1)
    indices = level.find(parents, words)
    assert indices.tolist() == [
        nodes.index(node) if node in nodes else -1 for node in zip(parents, words)
    ]
    assert level.value(0, np.array([1, -1, 4]), 9.0).tolist() == [-5, 9, 1]


def test_smoothed_probabilities_sum_to_one():
    model = brute_force.Trigrams(["a b a b c", "", "b a"], 2.0)
    for context in ((b"", b""), (b"a", b"b"), (b"c", b"a"), (b"a", b"unseen")):
        assert sum(
            model.chance((*context, word)) for word in (*model.vocabulary, b"unseen")
        ) == pytest.approx(1)


@pytest.mark.parametrize("tokens_per_shard", [200, 900, 10**6])
def test_scores_match_unquantised_reference_across_shard_sizes(spark, tokens_per_shard):
    rng = random.Random(7)
    train_texts = EDGE_CASE_TEXTS | {
        doc_id: random_text(rng, 60, rng.choice([4, 3000]))
        for doc_id in range(100, 200)
    }
    texts = train_texts | {
        doc_id: random_text(rng, 60, rng.choice([6, 5000]))
        for doc_id in range(200, 240)
    }
    model = TrigramModel.fit(
        create_edge_case_documents_df(spark, train_texts),
        strength=2.0,
        tokens_per_shard=tokens_per_shard,
    )
    assert (model.vocabulary.shards > MAX_MAPPED_FILES) == (tokens_per_shard == 200)
    reference = brute_force.Trigrams(train_texts.values(), 2.0)
    docs = create_edge_case_documents_df(spark, texts)
    assert_same_rows(
        model.vocabulary.score(docs),
        [(doc_id, *reference.unigram_row(text)) for doc_id, text in texts.items()],
    )
    scores = to_tuples(model.score(docs))
    assert sorted(doc_id for doc_id, _ in scores) == sorted(texts)
    expected = [
        (doc_id, *reference.unigram_row(texts[doc_id]), score)
        for doc_id, score in scores
    ]
    assert_same_rows(model.score_with_unigrams(docs), expected)
    for doc_id, score in scores:
        assert score == pytest.approx(
            reference.score(texts[doc_id]),
            abs=QUANTISATION_STEP * len(reference.trigrams(texts[doc_id])),
        )


def test_vocabulary_over_mmap_limit_preserves_token_order_across_partitions(
    sliced_spark, tmp_path
):
    rng = random.Random(19)
    train_text = " ".join(f"w{rank} " * (40 - rank) for rank in range(38))
    vocabulary = Vocabulary.fit(
        get_texts_by_id(create_documents_df(sliced_spark, {1: train_text})),
        f"file:{tmp_path}",
        4,
    )
    assert vocabulary.shards > MAX_MAPPED_FILES and (
        vocabulary.end_id,
        vocabulary.size,
    ) == (38, 39)

    def encode_texts(texts):
        return vocabulary.map_tokens(
            get_texts_by_id(create_documents_df(sliced_spark, texts).repartition(3)),
            lambda tokens: (
                tokens.doc_ids,
                to_list_array(tokens.ids[tokens.kinds], tokens.bounds),
            ),
            "doc_id long, ids array<long>",
        )

    texts = {
        doc_id: random_text(rng, rng.choice([0, 1, 50]), 45)
        for doc_id in range(-50, 50)
    }
    texts[50] = random_text(rng, 1_300_000, 45)
    word_to_id = {f"w{rank}": rank for rank in range(38)}
    expected = {
        doc_id: [*(word_to_id.get(word, 39) for word in text.split()), 38]
        for doc_id, text in texts.items()
    }
    assert sorted(zip(*encode_texts(texts).toArrow().to_pydict().values())) == sorted(
        expected.items()
    )
    assert encode_texts([]).isEmpty()


def test_long_text_is_not_truncated_and_word_order_affects_score(spark):
    model = TrigramModel.fit(
        create_documents_df(spark, {1: "one two three " * 400_000})
    )
    assert model.vocabulary.tokens == 1_200_001
    scores = dict(
        to_tuples(
            model.score(
                create_documents_df(
                    spark, {1: "one two three " * 9, 2: "three two one " * 9}
                )
            )
        )
    )
    assert scores[1] > scores[2] + 20


def test_partial_scores_are_summed_from_materialized_rows_without_rereading_input(
    spark, tmp_path
):
    create_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        path := str(tmp_path / "docs")
    )
    docs = spark.read.parquet(path)
    input_files = TrigramModel.fit(docs).score(docs).inputFiles()
    assert input_files and not set(input_files) & set(docs.inputFiles())


def test_reloaded_model_returns_same_scores(spark, tmp_path):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    model = TrigramModel.fit(
        docs.where("doc_id < 10"), str(tmp_path), strength=3.5, tokens_per_shard=200
    )
    loaded = TrigramModel.load(model.vocabulary.folder)
    assert sorted(to_tuples(loaded.score_with_unigrams(docs))) == sorted(
        to_tuples(model.score_with_unigrams(docs))
    )
    with pytest.raises(FileNotFoundError):
        TrigramModel.load(f"file:{tmp_path}")


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    model = TrigramModel.fit(create_documents_df(spark, []))
    assert to_tuples(model.score(create_documents_df(spark, {1: "any words"}))) == [
        (1, 0.0)
    ]
    assert model.score(create_documents_df(spark, [])).isEmpty()
    assert model.score_with_unigrams(create_documents_df(spark, [])).isEmpty()
