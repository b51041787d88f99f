"""Whitespace tokenization, as a Spark expression and as UTF-8 byte spans within a task.

A word is a run of characters other than ASCII whitespace.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tillworks.llm.arrays import segment_bounds, hash_spans


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def concat_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space before each and eight after the last; return the buffer and text offsets."""
    return (
        b" ".join([b"", *texts, b" " * 7]),
        segment_bounds([len(text) + 1 for text in texts]) + 1,
    )


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` has word indices ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], lower: bool = True) -> "Words":
        """Split texts on whitespace, lowercasing ASCII letters first if ``lower`` is set."""
        buffer, text_bounds = concat_texts(texts)
        data = np.frombuffer(buffer.lower() if lower else buffer, np.uint8)
        return cls.marked(
            data,
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))),
            text_bounds,
        )

    @classmethod
    def marked(
        cls, data: np.ndarray, word_mask: np.ndarray, text_bounds: np.ndarray
    ) -> "Words":
        """Build word spans from the byte runs that ``word_mask`` selects in a ``concat_texts`` buffer."""
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = edges[::2] + 1
        return cls(
            data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)
