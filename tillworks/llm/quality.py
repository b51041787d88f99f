"""Document quality grading using ordinal regression on hashed text features.

Ratings are ordered but not evenly spaced, so they are modelled with one weight vector and a
threshold between each pair of adjacent grades. The model is fitted on a bounded sample of rated
documents. Grading is a single scan of the full texts, without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import GOLDEN_GAMMA, segment_ids, run_bounds, segment_sums
from tillworks.llm.frames import (
    sample_labelled_documents,
    deduplicate_by_id,
    exclude_documents,
)
from tillworks.llm.ordinal import fit_cumulative_link, logistic
from tillworks.llm.tasks import Columns, to_list_array, map_texts, encode_utf8
from tillworks.llm.words import Words

# Smoothing term added to the word count when normalising features; it shrinks short texts' scores towards 0.
_PRIOR_WORDS = 4

# Word shape classes: letters map to their case, digits to "0" and each punctuation mark to itself.
_SHAPE_OF_BYTE = np.full(256, ord("a"), np.uint64)
_SHAPE_OF_BYTE[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPE_OF_BYTE[list(string.digits.encode())] = ord("0")
_SHAPE_OF_BYTE[list(string.punctuation.encode())] = list(string.punctuation.encode())
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with per-bucket ``weights``, the ascending observed ``grades`` and the ``thresholds`` between them."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_rows: int = 10_000,
        num_buckets: int = 2048,
        penalty: float = 0.1,
    ) -> "QualityModel":
        """Fit the model on ``ratings`` (doc_id, integer grade) for at most ``max_rows`` full documents.

        The sample takes ``max_rows * num_buckets`` floats of memory. Null grades are skipped.
        """

        def extract_features(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
            words = Words.of(texts, lower=False)
            flat_indices = np.sort(
                (
                    _feature_buckets(words, num_buckets)
                    + segment_ids(words.bounds) * num_buckets
                ).ravel()
            )
            runs = run_bounds(flat_indices)
            row, bucket = np.divmod(flat_indices[runs[:-1]], num_buckets)
            bounds = np.searchsorted(row, np.arange(len(texts) + 1))
            density = (np.diff(runs) / (words.counts[row] + _PRIOR_WORDS)).astype(
                np.float32
            )
            return (
                batch["doc_id"],
                batch["label"],
                to_list_array(bucket.astype(np.int32), bounds),
                to_list_array(density, bounds),
            )

        schema = "doc_id long, grade int, buckets array<int>, densities array<float>"
        sample = map_texts(
            sample_labelled_documents(docs, ratings, "grade", max_rows),
            extract_features,
            schema,
        ).toArrow()
        sample = sample.sort_by("doc_id")
        features = np.zeros((len(sample), num_buckets), np.float32)
        for row, bucket_ids, densities in zip(
            features, sample["buckets"], sample["densities"]
        ):
            row[bucket_ids.values.to_numpy()] = densities.values.to_numpy()
        grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
        return cls(*fit_cumulative_link(features, levels, penalty), grades)

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

        ``tail_probability`` is the probability of ``min_grade`` or better, and a row is kept if it is at
        least ``min_probability``. Each row is graded independently on its full text, regardless of its id.
        Null or empty text scores 0. A model fitted without ratings returns a null expected grade and keeps
        every row. Other columns are ignored; empty input gives empty output.
        """
        num_lower_grades = int(np.searchsorted(self.grades, min_grade))

        def grade_texts(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
            words = Words.of(texts, lower=False)
            word_scores = self.weights[_feature_buckets(words, len(self.weights))].sum(
                axis=0
            )
            scores = segment_sums(word_scores, words.bounds) / (
                words.counts + _PRIOR_WORDS
            )
            tail_probs = logistic(
                scores[:, None] - np.concatenate(([-np.inf], self.thresholds, [np.inf]))
            )
            expected_grades = (
                -np.diff(tail_probs) @ self.grades
                if len(self.grades)
                else [None] * len(texts)
            )
            return (
                batch["doc_id"],
                scores,
                expected_grades,
                tail_probs[:, num_lower_grades],
            )

        texts = docs.select(col("doc_id").cast("long"), encode_utf8())
        schema = (
            "doc_id long, score double, expected_grade double, tail_probability double"
        )
        return map_texts(texts, grade_texts, schema).withColumn(
            "kept", col("tail_probability") >= min_probability
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the documents that ``grade`` keeps, with all columns and one row per id (see ``deduplicate_by_id``)."""
        docs = deduplicate_by_id(docs)
        return exclude_documents(
            docs, self.grade(docs, min_grade, min_probability).where("NOT kept")
        )


def _feature_buckets(words: Words, num_buckets: int) -> np.ndarray:
    """Return four rows of hash buckets: each word, its shape, its punctuation mask and its repeat distance (up to 3).

    The mask only records where a word has punctuation, so weights learned for one mark generalise to others.
    """
    hashes = words.hashes()
    last_pos = words.starts + words.lengths - 1
    shapes = np.minimum(words.lengths // 4, 4).astype(np.uint64)
    punctuation_masks = np.ones(len(hashes), np.uint64)
    for pos in (
        words.starts,
        np.minimum(words.starts + 1, last_pos),
        np.maximum(last_pos - 1, words.starts),
        last_pos,
    ):
        shapes = shapes << 8 | _SHAPE_OF_BYTE[words.data[pos]]
        punctuation_masks = punctuation_masks << 1 | _IS_PUNCTUATION[words.data[pos]]

    text_ids = segment_ids(words.bounds)
    repeat_codes = np.ones(len(hashes), np.uint64)
    for lag in (3, 2, 1):
        repeat_codes[lag:][
            (hashes[lag:] == hashes[:-lag]) & (text_ids[lag:] == text_ids[:-lag])
        ] = (1 + lag)
    feature_hashes = (
        np.stack((hashes, shapes, punctuation_masks, repeat_codes)) * GOLDEN_GAMMA >> 32
    )
    return (feature_hashes * num_buckets >> 32).view(np.int64)
