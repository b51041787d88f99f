"""Test Hilbert curve indexing, and check nearest-neighbour search against a brute-force scan."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support.tables import assert_same_rows, to_tuples
from tillworks.llm import neighbours
from tillworks.llm.hilbert import hilbert_index
from tillworks.llm.neighbours import SearchSettings, nearest_neighbours


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 1), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices((2**bits,) * axes).reshape(axes, -1)
    index = hilbert_index(cells, bits)
    assert (np.sort(index) == np.arange(len(index))).all()
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


@pytest.mark.parametrize(("spread", "widest"), [(0.15, 40), (100.0, 400)])
def test_recall_and_window_size_on_clustered_and_unclustered_data(
    spark, caplog, spread, widest
):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(100, 32))[
        rng.integers(100, size=4000)
    ] + spread * rng.normal(size=(4000, 32))
    vectors = dict(enumerate(points.tolist()))
    df = create_embeddings_df(spark, vectors.items())
    with caplog.at_level("INFO", neighbours.log.name):
        settings = SearchSettings(block_size=32, recall_sample=80)
        rows = to_tuples(
            nearest_neighbours(df, df.where("vec_id % 10 = 0"), 5, settings)
        )
        actual = {(query_id, vec_id): score for query_id, _, vec_id, score in rows}
    expected = brute_force.nearest_neighbours(
        vectors, {vec_id: vectors[vec_id] for vec_id in range(0, 4000, 10)}, 5
    )
    hits = [
        (actual[query_id, vec_id], score)
        for query_id, _, vec_id, score in expected
        if (query_id, vec_id) in actual
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert np.allclose(*zip(*hits), rtol=0, atol=1e-14)
    assert caplog.records[-1].args[0] < widest


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = dict.fromkeys(range(10, 60), [1.0, 2.0, 0.0]) | {
        1: [-1.0, 0.0, 3.0],
        2: [2.0, 4.0, 0.0],
        3: [0.0, 1.0, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0, -0.0],
        [1.0, None, 1.0],
        [float("nan"), 1.0, 1.0],
        [1.0, float("-inf"), 1.0],
    ]
    rows = [
        *(valid | {3: [0.0, 1e200]}).items(),
        *enumerate(invalid, 100),
        (None, [1.0, 2.0, 0.0]),
        (1, valid[1]),
    ]
    df = with_conflicting_columns(create_embeddings_df(spark, rows))
    assert_same_rows(
        nearest_neighbours(df, df, 3), brute_force.nearest_neighbours(valid, valid, 3)
    )


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    pair_df = create_embeddings_df(spark, [(1, [1.0]), (2, [-3.0])])
    empty_df = create_embeddings_df(spark, [])
    assert_same_rows(
        nearest_neighbours(pair_df, pair_df), [(1, 1, 2, -1.0), (2, 1, 1, -1.0)]
    )
    assert (
        nearest_neighbours(empty_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, pair_df).isEmpty()
    )
