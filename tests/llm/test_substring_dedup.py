"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    create_edge_case_documents_df,
    random_text,
)
from tests.support.results import run_concurrently, get_selected_cases
from tillworks.llm.substring_dedup import ANCHOR_FRACTIONS, remove_repeats


def build_corpus(width: int) -> dict:
    rng = random.Random(5)
    passage = random_text(rng, 80)
    exact_width = "é" + random_text(rng, 40)[: width - 2]
    too_short = random_text(rng, 40)[: width - 1]
    texts = [
        *(
            f"{random_text(rng, rng.randrange(20))} {apply_random_edits(rng, passage, rng.randrange(4))}"
            for _ in range(15)
        ),
        *[passage] * 20,
        *(
            f"({exact_width})",
            f"[{exact_width}]",
            exact_width,
            f"({too_short})",
            f"[{too_short}]",
        ),
        *(passage[: width // 2], passage[width // 2 : width]),
        *("ab" * 200, "abc" * 70 + "d" + "abc" * 70, "雲🎁" * 60),
        *("".join(rng.choices(["a" * 19, "b", "ab" * 9], k=40)) for _ in range(6)),
    ]
    return EDGE_CASE_TEXTS | dict(zip(rng.sample(range(100, 1000), len(texts)), texts))


def collect_sorted_rows(df) -> list[tuple]:
    return [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept))
        for row in sorted(df.collect())
    ]


@pytest.fixture(scope="module")
def results(request, spark):
    def run_dedup(width, anchor_fractions):
        # Use tiny Arrow batches and several partitions so that equal keys span batch boundaries.
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", "3")
        return collect_sorted_rows(
            remove_repeats(
                create_edge_case_documents_df(session, build_corpus(width)),
                width,
                anchor_fractions,
            )
        )

    return run_concurrently(run_dedup, get_selected_cases(request, "width", "shares"))


@pytest.mark.parametrize(
    ("width", "shares"), [(100, ANCHOR_FRACTIONS), (100, ()), (67, (0.5,))]
)
def test_matches_reference_with_and_without_anchor_reduction(results, width, shares):
    assert results[width, shares].result() == brute_force.remove_duplicate_substrings(
        build_corpus(width), width
    )


def test_removes_duplicate_at_end_of_long_text(spark):
    text = random_text(random.Random(6), 200_000)
    duplicate = text[1000:1300]
    assert collect_sorted_rows(
        remove_repeats(create_documents_df(spark, {1: f"{text}#{duplicate}"}))
    ) == [(1, len(text) + 301, [(len(text) + 1, len(text) + 301)], f"{text}#".encode())]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
