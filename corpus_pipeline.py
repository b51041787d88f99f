"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns. Null text is treated as empty, and empty input
produces empty output. The stages before mixing drop rows with a null id and deduplicate by id.
Mixing then intentionally repeats rows to upsample sources, and packing includes every row.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import exact_dedup, mixing, near_dedup
from tillworks.llm.frames import stored
from tillworks.llm.quality import QualityModel
from tillworks.llm.queries import (
    JUNK,
    SOURCE_WEIGHTS,
    graded_ratings,
    packing_manifest,
    read,
)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents in ``sf_dir`` and keep documents with junk probability <= 0.5."""
    model = QualityModel.fit(
        read(spark, sf_dir, "documents"), graded_ratings(read(spark, sf_dir, "labels"))
    )
    return model.select(docs, min_grade=JUNK + 1)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the first document in each group."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mixing.apply_mix_plan(
        docs,
        mixing.build_mix_plan(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks and pack them into sequences of at most 4096 tokens."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_junk),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
