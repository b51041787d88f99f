"""Test ordinal regression against known parameters and the quality model against held-out ratings."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    DUPLICATE_AND_NULL_ID_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    random_text,
)
from tests.support.tables import to_tuples
from tillworks.llm.ordinal import fit_cumulative_link
from tillworks.llm.quality import QualityModel

# Fraction of words deliberately corrupted in the generated text for each grade.
NOISE_RATE_BY_GRADE = {1: 0.9, 2: 0.6, 4: 0.3, 5: 0.0}


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(9)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.0]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(features, levels, penalty=0.1)
    assert fitted[0] == pytest.approx(weights, abs=0.06) and fitted[1] == pytest.approx(
        thresholds, abs=0.06
    )


def generate_graded_text(rng: random.Random, grade: int, num_words: int = 150) -> str:
    return " ".join(
        f"{word}$$" if rng.random() < NOISE_RATE_BY_GRADE[grade] else word
        for word in random_text(rng, num_words).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    grades = {
        doc_id: rng.choice(list(NOISE_RATE_BY_GRADE)) for doc_id in range(100, 700)
    }
    docs = create_edge_case_documents_df(
        spark,
        EDGE_CASE_TEXTS
        | {
            doc_id: generate_graded_text(rng, grade) for doc_id, grade in grades.items()
        },
    )
    ratings = [*grades.items(), (7, None), (None, 1), (9999, 3), (100, 0)]
    return QualityModel.fit(
        docs, spark.createDataFrame(ratings, "doc_id long, grade int"), max_rows=500
    )


def test_grades_unseen_texts_and_selects_by_tail_probability(spark, model):
    rng = random.Random(11)
    grades = np.array([rng.choice(list(NOISE_RATE_BY_GRADE)) for _ in range(200)])
    docs = create_documents_df(
        spark,
        {
            doc_id: generate_graded_text(rng, grade)
            for doc_id, grade in enumerate(grades)
        },
    )
    graded = model.grade(docs, min_grade=3).toPandas().sort_values("doc_id")
    assert (
        model.grades.tolist() == list(NOISE_RATE_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    assert np.abs(graded.expected_grade - grades).mean() < 0.2
    assert (graded.kept == (grades >= 3)).mean() > 0.97
    assert sorted(to_tuples(model.select(docs, 3).select("doc_id"))) == list(
        zip(graded.doc_id[graded.kept])
    )


def test_grades_all_edge_case_rows_without_truncating_long_text(spark, model):
    rng = random.Random(12)
    texts = EDGE_CASE_TEXTS | {
        20: f"{generate_graded_text(rng, 5, 20_000)} {generate_graded_text(rng, 1, 200_000)}"
    }
    graded = model.grade(
        create_edge_case_documents_df(spark, texts), min_grade=3
    ).collect()
    assert len(graded) == len(texts) + len(DUPLICATE_AND_NULL_ID_ROWS)
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in graded
    )
    assert {row.score for row in graded if row.doc_id in (1, 2, 3)} == {0}
    assert [row.kept for row in graded if row.doc_id == 20] == [False]
    assert model.grade(create_documents_df(spark, []), 3).isEmpty()


@pytest.mark.parametrize(
    ("ratings", "wanted"), [([], (None, 1.0, True)), ([(7, 0)], (0.0, 0.0, False))]
)
def test_no_ratings_or_single_grade_yields_constant_model(spark, ratings, wanted):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    model = QualityModel.fit(
        docs, spark.createDataFrame(ratings, "doc_id long, grade int")
    )
    assert {row[2:] for row in to_tuples(model.grade(docs, 1))} == {wanted}
