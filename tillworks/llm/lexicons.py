"""Lexicons for toxicity features: matching obfuscated words and learning a lexicon from labelled data."""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, log

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    segment_ids,
    run_starts,
)
from tillworks.llm.tasks import Columns, map_texts
from tillworks.llm.words import Words, concat_texts

# Common English abusive terms, by category.
ENGLISH_LEXICONS = {
    "insults": (
        "clown coward cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron morons "
        "pathetic scum stupid trash ugly worthless"
    ).split(),
    "profanity": "ass asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit".split(),
    "threats": "choke destroy die hate hurt kill murder punch shoot stab strangle".split(),
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted ustedes".split()

# Leetspeak characters and the letters they replace. An asterisk can mask any letter, so it is left unchanged.
_STAND_INS = b"013457@$*"
_STOOD_FOR = b"oieastas*"
_DEOBFUSCATION_TABLE = bytes.maketrans(
    _STAND_INS + string.ascii_uppercase.encode(),
    _STOOD_FOR + string.ascii_lowercase.encode(),
)

OTHER, STAND_IN, SMALL, CAPITAL = range(4)
_BYTE_CLASSES = np.full(256, OTHER, np.uint8)
_BYTE_CLASSES[list(_STAND_INS)] = STAND_IN
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = SMALL
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = CAPITAL
# Lead bytes and lengths of the UTF-8 sequences for Latin-1 symbols, general punctuation and symbols, and emoji.
_UTF8_SYMBOL_SEQUENCES = ((0xC2, 2), (0xE2, 3), (0xF0, 4))

_STEM_BYTES = (4, 5, 6, 7)
_FILTER_BITS = 18
# Minimum log-likelihood ratio, in nats, of a learned term's own toxicity rate against the corpus base rate.
_MIN_EVIDENCE = 8.0
_MIN_PRECISION = 0.7
_MIN_NEW_DOCUMENTS = 3
_TERMS_PER_DOCUMENT = 2


@dataclass(frozen=True)
class Spelling:
    """Texts tokenized into lowercase runs of letters, with leetspeak decoded: ``1D10T`` becomes ``idiot``."""

    raw: np.ndarray
    kinds: np.ndarray
    text_bounds: np.ndarray
    words: Words
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Spelling":
        """Tokenize and deobfuscate ``texts``.

        A leetspeak character is part of a word if a letter follows it, directly or after one more such character.
        """
        buffer, text_bounds = concat_texts(texts)
        raw = np.frombuffer(buffer, np.uint8)
        byte_classes = np.frombuffer(
            buffer.translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        in_word = byte_classes >= SMALL
        for lead_byte, size in _UTF8_SYMBOL_SEQUENCES:
            in_word[np.flatnonzero(raw == lead_byte)[:, None] + np.arange(size)] = False
        leet_idx = np.flatnonzero(byte_classes == STAND_IN)
        leet_idx = leet_idx[
            in_word[leet_idx + 1]
            | ((byte_classes[leet_idx + 1] == STAND_IN) & in_word[leet_idx + 2])
        ]
        in_word[leet_idx] = True
        words = Words.marked(
            np.frombuffer(buffer.translate(_DEOBFUSCATION_TABLE), np.uint8),
            in_word,
            text_bounds,
        )
        is_obfuscated = np.zeros(len(words.starts), bool)
        is_obfuscated[np.searchsorted(words.starts, leet_idx, "right") - 1] = True
        return cls(raw, byte_classes, text_bounds, words, is_obfuscated)

    @cached_property
    def terms(self) -> np.ndarray:
        """Term hashes with one column per word: the full word, then its prefixes, which inflected forms share."""
        word_hashes = self.words.hashes()
        prefixes = sliding_uint64_view(self.words.data)[self.words.starts]
        stem_hashes = (
            np.where(
                self.words.lengths >= size,
                (prefixes & ((1 << 8 * size) - 1)) * GOLDEN_GAMMA,
                word_hashes,
            )
            for size in _STEM_BYTES
        )
        return np.stack((word_hashes, *stem_hashes))


class Lexicon:
    """A set of term hashes optimised for bulk membership tests with a low hit rate."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms.astype(np.uint64))

    @classmethod
    def of(cls, words: Iterable[str]) -> "Lexicon":
        """Build a lexicon from ``words`` and their variants with one inner letter masked by an asterisk."""
        words = list(words)
        masked_words = [
            f"{word[:i]}*{word[i + 1 :]}"
            for word in words
            for i in range(1, len(word) - 1)
        ]
        return cls(
            Spelling.of([word.encode() for word in words + masked_words]).terms[0]
        )

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index (column) and lexicon index of each match in ``terms``."""
        candidates = np.flatnonzero(
            self._filter[(terms.ravel() >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        hashes = terms.ravel()[candidates]
        term_idx = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        is_match = self.terms[term_idx] == hashes
        return candidates[is_match] % max(terms.shape[-1], 1), term_idx[is_match]

    @cached_property
    def _filter(self) -> np.ndarray:
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[self.terms >> (64 - _FILTER_BITS)] = True
        return present


def learn_lexicon(sample: DataFrame, max_terms: int = 1024) -> Lexicon:
    """Learn words and stems that indicate toxicity, in any language, from ``sample_labelled_documents`` output.

    Spark computes per-class document frequencies and returns the ``max_terms`` most discriminative terms.
    Greedy set cover then selects terms as long as they cover toxic documents that earlier terms
    do not. This excludes the benign words of a heavily duplicated toxic document.
    """
    num_docs, num_toxic = sample.agg(count("*"), count_if(col("label") > 0)).first()
    if not 0 < num_toxic < num_docs:
        return Lexicon(np.empty(0))
    candidates = _select_discriminative_terms(sample, num_toxic / num_docs, max_terms)
    num_terms = len(candidates.terms)

    def build_term_bitmaps(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        spelling = Spelling.of(texts)
        word_idx, term_idx = candidates.find(spelling.terms)
        doc_terms = np.zeros((len(texts), num_terms), bool)
        doc_terms[segment_ids(spelling.words.bounds)[word_idx], term_idx] = True
        return [[row.tobytes() for row in np.packbits(doc_terms, axis=1)]]

    bitmaps = (
        map_texts(sample.where("label > 0"), build_term_bitmaps, "holds binary")
        .toArrow()["holds"]
        .to_pylist()
    )
    doc_terms = np.unpackbits(
        np.frombuffer(b"".join(bitmaps), np.uint8).reshape(num_toxic, -1),
        axis=1,
        count=num_terms,
    )
    return Lexicon(candidates.terms[_greedy_set_cover(doc_terms.view(bool))])


def _greedy_set_cover(doc_terms: np.ndarray) -> list[int]:
    """Greedily select terms (columns) until each document (row) contains enough of them or the gain is too small."""
    doc_freqs = doc_terms.sum(axis=0)
    coverage = np.zeros(len(doc_terms), np.int64)
    selected = []
    gains = doc_freqs.copy()
    while gains.max(initial=0) >= _MIN_NEW_DOCUMENTS:
        selected.append(best := np.lexsort((doc_freqs, gains))[-1])
        has_term = doc_terms[:, best]
        coverage += has_term
        gains -= doc_terms[has_term & (coverage == _TERMS_PER_DOCUMENT)].sum(axis=0)
        # A term that never occurs without this one, such as a longer stem of the same word, is redundant.
        gains[doc_terms[has_term].sum(axis=0) == doc_freqs] = 0
    return selected


def _select_discriminative_terms(
    sample: DataFrame, base_rate: float, max_terms: int
) -> Lexicon:
    def count_documents(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        spelling = Spelling.of(texts)
        codes, terms = pd.factorize(spelling.terms.ravel())
        pairs = np.sort(
            (
                codes.reshape(spelling.terms.shape) << 32
                | segment_ids(spelling.words.bounds)
            ).ravel()
        )
        pairs = pairs[run_starts(pairs)]
        term_idx = pairs >> 32
        is_toxic = batch["label"].to_numpy()[pairs & 0xFFFFFFFF] > 0
        return (
            terms.view(np.int64),
            np.bincount(term_idx),
            np.bincount(term_idx[is_toxic], minlength=len(terms)),
        )

    counts = map_texts(
        sample, count_documents, "term long, documents long, toxic long", 2 << 20
    )
    counts = counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    num_docs = col("documents")
    num_toxic = col("toxic")
    num_clean = col("documents") - col("toxic")
    llr = num_toxic * (log(num_toxic / num_docs) - math.log(base_rate))
    llr += num_clean * (
        log(greatest(num_clean, lit(1)) / num_docs) - math.log1p(-base_rate)
    )
    candidates = counts.where(
        (num_toxic / num_docs >= max(_MIN_PRECISION, base_rate))
        & (llr >= _MIN_EVIDENCE)
    )
    return Lexicon(
        candidates.orderBy(llr.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )
