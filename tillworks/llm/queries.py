"""Queries that run the corpus operators with their production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each as
``<table>.parquet``. Every function reads its tables in full.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, sha2, size, when

from tillworks.llm import (
    chat,
    exact_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    substring_dedup,
)
from tillworks.llm.frames import deduplicate_by_id
from tillworks.llm.language_model import TrigramModel
from tillworks.llm.quality import QualityModel
from tillworks.llm.toxicity import ToxicityModel
from tillworks.session import configure_session

JUNK, ABUSIVE, CLEAN = range(3)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# DuckDB equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine similarity, of each embedding whose id is divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.where("vec_id % 50 = 0"), k=5
    )


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Combine the quality and toxicity labels into an ordinal ``grade``: junk < readable but abusive < clean."""
    readable_grade = when(col("toxic") == 1, ABUSIVE).otherwise(CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") > 0, readable_grade)
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and probability of not being junk; it is kept at 0.5 or above."""
    docs = read(spark, data_dir, "documents")
    return QualityModel.fit(
        docs, graded_ratings(read(spark, data_dir, "labels"))
    ).grade(docs, min_grade=JUNK + 1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram and unigram log10 probabilities under a model fitted on four of five folds."""
    docs = read(spark, data_dir, "documents")
    held_out = _fold_id() == 1
    model = TrigramModel.fit(docs.where(~held_out))
    return model.score_with_unigrams(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the labels of one of five folds held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _fold_id() == 0
    scores = ToxicityModel.fit(
        docs, read(spark, data_dir, "labels").where(~held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping duplicates and prefixes of other conversations."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first with the same whitespace-normalised text, and add a text digest for auditing."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(exact_dedup.normalise_whitespace(col("text")), 256)
    groups = exact_dedup.duplicate_groups(docs).withColumn(
        "kept", col("doc_id") == col("keep_id")
    )
    return groups.join(
        deduplicate_by_id(docs).select("doc_id", digest.alias("text_sha256")), "doc_id"
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each chunk of ``docs`` in 4096-token sequences, with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.tokenize_and_chunk(docs, tokenizer_file, END_OF_DOCUMENT)
    return packing.pack_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(read(spark, data_dir, "documents"), tokenizer_dir)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's duplicate substrings of 100 bytes or more, with a digest of the remaining text."""
    return substring_dedup.remove_repeats(
        read(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, with at most three copies of each."""
    docs = read(spark, data_dir, "documents")
    plan = mixing.build_mix_plan(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their four-word shingles."""
    docs = read(spark, data_dir, "documents")
    groups = near_dedup.near_duplicate_groups(
        docs, near_dedup.SimilaritySettings(shingle_words=4)
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def _fold_id() -> Column:
    """Hash ``doc_id`` into one of five folds."""
    return crc32(col("doc_id").cast("string")) % 5
