"""Exact deduplication by progressive refinement, using only DataFrame operations.

Documents are grouped by length, groups of two or more are split by prefix hash, and only the
remaining candidates are compared by a hash of the full text. Texts are never shuffled, and groups
of any size are spread across tasks. The first scan has to read every text, because length is
measured after whitespace normalisation; only candidates are read again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tillworks.llm.frames import (
    MAX_BROADCAST_ROWS,
    deduplicate_by_id,
    stored,
    with_group_aggregates,
    exclude_documents,
)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space; null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\t-\r]", " ")


def duplicate_groups(
    docs: DataFrame, prefix_length: int = 128, filter_words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the smallest id with the same text) and ``group_size`` for each document.

    Texts of any length are compared in full after ``normalise_whitespace``, so null and empty texts
    form one group. Rows with a null id are dropped, and rows that share an id count as one document
    (see ``deduplicate_by_id``). Other columns are ignored; empty input gives empty output.
    ``filter_words`` sizes the Bloom filter and affects only performance; one word per ten candidates
    avoids hashing about 90% of the other texts.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    blocking_keys = texts.select(
        "doc_id", normalise_whitespace(col("text")).alias("text")
    ).select(
        "doc_id",
        octet_length("text").alias("length"),
        xxhash64(substring("text", 1, prefix_length)).alias("prefix"),
    )
    candidates = blocking_keys = stored(blocking_keys)
    for group_keys in (["length"], ["length", "prefix"]):
        candidates = with_group_aggregates(
            candidates, group_keys, having="size > 1", size=count("*")
        ).drop("size")

    digest = unhex(sha2(normalise_whitespace(col("text")), 256)).alias("digest")
    digests = stored(
        _apply_bloom_filter(texts, candidates, filter_words).select("doc_id", digest)
    )
    groups = with_group_aggregates(
        digests, ["digest"], keep_id=F.min("doc_id"), group_size=count("*")
    )
    return blocking_keys.join(groups, "doc_id", "left").select(
        "doc_id",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document that ``duplicate_groups`` keeps."""
    return exclude_documents(
        deduplicate_by_id(docs), duplicate_groups(docs).where("doc_id != keep_id")
    )


def _apply_bloom_filter(
    texts: DataFrame, candidates: DataFrame, filter_words: int
) -> DataFrame:
    """Filter ``texts`` during the scan with a blocked Bloom filter of the ids in ``candidates``.

    The filter is broadcast and has at most ``filter_words`` 64-bit words, regardless of the candidate count.
    A false positive costs an extra hash but does not affect the result, since its text is unique.
    """
    word_idx = pmod(xxhash64("doc_id"), lit(filter_words))
    mask = expr(
        "shiftleft(1L, hash(doc_id, 1) & 63) | shiftleft(1L, hash(doc_id, 2) & 63)"
    )
    bloom_filter = candidates.groupBy(word_idx.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_idx == col("word")) & (col("bits").bitwiseAND(mask) == mask)
    return texts.join(broadcast(stored(bloom_filter)), might_contain, "left_semi")
