"""Test toxicity features on hand-computed examples, boosted trees on a known rule, and the model on held-out texts.

The abusive sentences are synthetic test data.
"""

import random
import string

import numpy as np
import pytest

from tests.llm.corpora import (
    DUPLICATE_AND_NULL_ID_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support.tables import to_tuples
from tillworks.llm.boosting import BoostingSettings, CalibratedForests, fit_isotonic
from tillworks.llm.lexicons import SECOND_PERSON, Lexicon
from tillworks.llm.toxicity import ToxicityFeatures, ToxicityModel


def test_features_handle_case_punctuation_and_obfuscation():
    features = ToxicityFeatures(
        {"insults": Lexicon.of(["idiot"])}, Lexicon.of([]), Lexicon.of(SECOND_PERSON)
    )
    texts = ["You utter 1D10T!!", "“id*ot”, idiotic idiot you", "you", "idiot", ""]
    actual = {
        name: values.tolist()
        for name, values in features.named([text.encode() for text in texts]).items()
    }
    assert actual["abusive_words"] == [1, 2, 0, 1, 0]
    assert actual["insults_density"] == [1 / 3, 2 / 4, 0, 1, 0]
    assert actual["second_person_proximity"] == [1 / 2, 1, 0, 0, 0]
    assert (
        actual["obfuscation_rate"]
        == actual["obfuscated_abuse_rate"]
        == [1 / 3, 1 / 4, 0, 0, 0]
    )
    assert (actual["capital_rate"][0], actual["punctuation_rate"][0]) == (
        3 / 18,
        2 / 18,
    )


def test_isotonic_regression_pools_adjacent_violators():
    values, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0.0, 1, 0, 1, 0, 1])
    )
    assert (values.tolist(), probabilities.tolist()) == ([1, 3.25, 6], [0, 0.5, 1])


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(13)
    features = rng.random((12_000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 0.5) & (features[:, 1] < 0.4), 0.8, 0.1
    )
    labels = (rng.random(len(features)) < true_probabilities).astype(float)
    model = CalibratedForests.fit(features[:9000], labels[:9000], BoostingSettings())
    assert (
        np.abs(model.probabilities(features[9000:]) - true_probabilities[9000:]).mean()
        < 0.03
    )


def generate_comment(rng: random.Random, is_toxic: bool, num_words: int = 40) -> str:
    """Generate random words. If toxic, append two lexicon insults or two variants of an out-of-lexicon insult."""
    words = ["".join(rng.choices("bcdfg", k=3)) for _ in range(num_words)]
    if is_toxic:
        words += rng.choice(
            [
                ["moron", "LOSER"],
                [f"zorgl{rng.choice(string.ascii_lowercase) * n}" for n in (2, 3)],
            ]
        )
    return " ".join(words)


def test_detects_lexicon_and_learned_insults_in_unseen_texts(spark):
    rng = random.Random(14)
    texts = {
        doc_id: generate_comment(rng, doc_id % 5 == 0) for doc_id in range(100, 600)
    }
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 400)),
        (1, 0),
        (7, None),
        (None, 1),
    ]
    texts |= {
        1000: generate_comment(rng, True, 300_000),
        1001: generate_comment(rng, False, 300_000),
    }
    docs = create_edge_case_documents_df(spark, EDGE_CASE_TEXTS | texts)
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = to_tuples(model.score(docs))
    assert len(scores) == len(EDGE_CASE_TEXTS) + len(texts) + len(
        DUPLICATE_AND_NULL_ID_ROWS
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        doc_id for doc_id in texts if doc_id % 5 == 0
    }
    assert model.score(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(7, 0), (1, 0)], 0.0), ([(7, 1)], 1.0)]
)
def test_no_labels_or_single_class_yields_constant_score(spark, labels, score):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert {actual for _, actual in to_tuples(model.score(docs))} == {score}
