"""Test SuperMinHash and union-find, and check near-duplicate detection against an all-pairs reference."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    create_edge_case_documents_df,
    random_text,
)
from tests.support.tables import assert_same_rows
from tillworks.llm.arrays import segment_bounds
from tillworks.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from tillworks.llm.superminhash import shingle_sets, compute_signatures
from tillworks.llm.union_find import find_connected_components


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_set_sizes_match_reference(width):
    _, bounds = shingle_sets(
        [(text or "").encode() for text in EDGE_CASE_TEXTS.values()], width
    )
    assert np.diff(bounds).tolist() == [
        len(brute_force.shingle_set(text, width)) for text in EDGE_CASE_TEXTS.values()
    ]


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    # Each pair of 30-element sets shares 20 elements, giving a Jaccard similarity of 0.5.
    elements = np.random.default_rng(1).integers(
        2**64, size=(2000, 40), dtype=np.uint64
    )
    bounds = segment_bounds([30] * 2000)
    left, right = (
        compute_signatures(subset.ravel(), bounds, 150)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.25 / 150


def test_early_termination_matches_minimum_of_per_element_signatures():
    elements = np.random.default_rng(2).integers(2**64, size=400, dtype=np.uint64)
    element_signatures = compute_signatures(elements, np.arange(401), 150)
    assert (
        compute_signatures(elements, np.array([0, 400]), 150)[0]
        == element_signatures.min(axis=0)
    ).all()


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (70, 70), (81, 80)], "node long, root long"
    )
    assert_same_rows(
        find_connected_components(edges_df, links_per_task=25),
        [*((node, 0) for node in range(1, 60)), (81, 80)],
    )


def build_adversarial_corpus() -> dict:
    rng = random.Random(4)
    base_text = random_text(rng, 120)
    shared_prefix = random_text(rng, 60)
    long_text = random_text(rng, 200_000)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(60)]
    boundary_words = random_text(rng, 103).split()
    texts = [
        *chain,
        *variants,
        *(
            apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            for _ in range(120)
        ),
        *[base_text] * 80,
        *(f"{shared_prefix} {random_text(rng, rng.randrange(30))}" for _ in range(80)),
        *(long_text, apply_random_edits(rng, long_text, 50)),
        # The first two meet the threshold exactly (80 of 100 shingles shared); the third is below it with either.
        *(
            " ".join(boundary_words[:93]),
            " ".join(boundary_words[10:]),
            " ".join(boundary_words[:74]),
        ),
    ]
    return EDGE_CASE_TEXTS | dict(
        zip(rng.sample(range(100, 10_000), len(texts)), texts)
    )


def test_groups_match_reference_for_chains_dense_clusters_and_templates(spark):
    texts = build_adversarial_corpus()
    groups_df = near_duplicate_groups(
        create_edge_case_documents_df(spark, texts),
        SimilaritySettings(shingle_words=4, tile_shingles=4000),
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(texts, 4))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
