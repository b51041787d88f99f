"""Toxicity scoring with gradient-boosted trees over a few dense features of the full text.

The features are the match densities of several lexicons, the proximity of those matches to second-person
words, and the rates of capitals, of ``!`` and ``?`` and of obfuscated words. The model is fitted on a
bounded sample of labelled documents. Scoring is a single scan, without a shuffle.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.boosting import BoostingSettings, CalibratedForests
from tillworks.llm.frames import sample_labelled_documents, stored
from tillworks.llm.lexicons import (
    CAPITAL,
    ENGLISH_LEXICONS,
    SECOND_PERSON,
    Lexicon,
    Spelling,
    learn_lexicon,
)
from tillworks.llm.tasks import Columns, to_list_array, map_texts, encode_utf8


@dataclass(frozen=True)
class ToxicityFeatures:
    """Feature extractor using ``listed`` lexicons by category, ``learned`` words and stems, and second-person ``address`` terms."""

    listed: dict[str, Lexicon]
    learned: Lexicon
    address: Lexicon

    def named(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Return the features keyed by name, with one value per text. All are 0 for an empty text."""
        spelling = Spelling.of(texts)
        words, raw = spelling.words, spelling.raw

        def count(
            positions: np.ndarray, bounds: np.ndarray = words.bounds
        ) -> np.ndarray:
            return np.diff(np.searchsorted(positions, bounds))

        def rate(
            positions: np.ndarray, bounds: np.ndarray = words.bounds
        ) -> np.ndarray:
            return count(positions, bounds) / np.maximum(np.diff(bounds), 1)

        matches = {
            f"{category}_density": lexicon.find(spelling.terms[0])[0]
            for category, lexicon in self.listed.items()
        }
        matches["learned_density"] = np.unique(self.learned.find(spelling.terms)[0])
        abusive_positions = np.unique(np.concatenate(list(matches.values())))
        second_person_positions = self.address.find(spelling.terms[0])[0]
        return {
            "abusive_words": count(abusive_positions),
            "abusive_density": rate(abusive_positions),
            **{name: rate(positions) for name, positions in matches.items()},
            "second_person_density": rate(second_person_positions),
            "second_person_proximity": _proximity(
                abusive_positions, second_person_positions, words.bounds
            ),
            "capital_rate": rate(
                np.flatnonzero(spelling.kinds == CAPITAL), spelling.text_bounds
            ),
            "punctuation_rate": rate(
                np.flatnonzero((raw == ord("!")) | (raw == ord("?"))),
                spelling.text_bounds,
            ),
            "obfuscation_rate": rate(np.flatnonzero(spelling.disguised)),
            "obfuscated_abuse_rate": rate(
                abusive_positions[spelling.disguised[abusive_positions]]
            ),
        }

    def matrix(self, texts: list[bytes]) -> np.ndarray:
        """Return the feature matrix, with one row per text."""
        return np.column_stack(list(self.named(texts).values()))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a feature extractor with calibrated gradient-boosted trees."""

    features: ToxicityFeatures
    trees: CalibratedForests

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 30_000,
        lexicons: Mapping[str, Iterable[str]] = ENGLISH_LEXICONS,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "ToxicityModel":
        """Fit the model on ``labels`` (doc_id, toxic as 0 or 1) for at most ``max_rows`` full documents.

        Only their features are collected to the driver. Null labels are skipped. With no labels, or
        no toxic ones, the model scores everything 0.
        """
        sample = stored(sample_labelled_documents(docs, labels, "toxic", max_rows))
        lexicons_by_category = {
            category: Lexicon.of(words) for category, words in lexicons.items()
        }
        features = ToxicityFeatures(
            lexicons_by_category, learn_lexicon(sample), Lexicon.of(SECOND_PERSON)
        )
        num_features = len(features.named([b""]))

        def extract_features(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
            bounds = np.arange(len(texts) + 1) * num_features
            return (
                batch["doc_id"],
                batch["label"],
                to_list_array(features.matrix(texts).ravel(), bounds),
            )

        table = map_texts(
            sample, extract_features, "doc_id long, toxic int, features array<double>"
        ).toArrow()
        table = table.sort_by("doc_id")
        matrix = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_features)
        )
        return cls(
            features,
            CalibratedForests.fit(
                matrix, (table["toxic"].to_numpy() > 0).astype(float), settings
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the calibrated probability that the text is toxic, for each row.

        The score depends only on the full text; null is treated as empty. Each row is scored
        independently, regardless of its id. Other columns are ignored; empty input gives empty output.
        """

        def score_texts(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
            return batch["doc_id"], self.trees.probabilities(
                self.features.matrix(texts)
            )

        return map_texts(
            docs.select(col("doc_id").cast("long"), encode_utf8()),
            score_texts,
            "doc_id long, score double",
        )


def _proximity(first: np.ndarray, second: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's inverse minimum distance between a word in ``first`` and another in ``second``, or 0 if none."""
    tagged_positions = np.sort(
        np.concatenate((2 * first, 2 * np.setdiff1d(second, first) + 1))
    )
    positions, tags = np.divmod(tagged_positions, 2)
    text_ids = np.searchsorted(bounds, positions, "right") - 1
    pair_starts = np.flatnonzero(
        (tags[1:] != tags[:-1]) & (text_ids[1:] == text_ids[:-1])
    )
    proximity = np.zeros(len(bounds) - 1)
    np.maximum.at(
        proximity,
        text_ids[pair_starts],
        1 / (positions[pair_starts + 1] - positions[pair_starts]),
    )
    return proximity
