"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    explode_outer,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tillworks.llm.tasks import encode_utf8
from tillworks.operators.joins import skew_join
from tillworks.session import materialize

# Broadcast threshold for tables with a few numeric columns: some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_SALT_BUCKETS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and let Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small, to avoid shuffling texts."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, whose ``doc_id`` is not in ``excluded``."""
    excluded_ids = broadcast_if_small(stored(excluded.select("doc_id")))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and, for each id, keep the row whose content sorts last."""
    df = df.where(col(id_col).isNotNull())
    if df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    sort_key = struct(content_col, xxhash64(to_json(struct("*"))))
    candidates = df.select(
        id_col, struct("*").alias("row"), sort_key.alias("preference")
    )
    return (
        candidates.groupBy(id_col)
        .agg(max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and UTF-8 encoded ``text``, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), encode_utf8()))


def with_group_aggregates(
    df: DataFrame,
    keys: list[str],
    salt_by: str = "doc_id",
    having: str = "true",
    **aggs: Column,
) -> DataFrame:
    """Add the group aggregates ``aggs`` to each row, keeping only the groups that satisfy ``having``.

    Equivalent to a window partitioned by ``keys``, without sending a whole group to one task. Groups
    are partially aggregated before the shuffle, then joined back with a salt derived from ``salt_by``.
    Each group's aggregates are replicated only to the salts it uses. Keys must not be null.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(_SALT_BUCKETS)).cast("int")
    )
    salt_mask = F.expr("bit_or(shiftleft(1L, _salt))").alias("_used")
    groups = (
        salted.groupBy(*keys)
        .agg(salt_mask, *(expr.alias(name) for name, expr in aggs.items()))
        .where(having)
    )
    salts = F.filter(
        sequence(lit(0), lit(_SALT_BUCKETS - 1)),
        lambda salt: bit_get("_used", salt) == 1,
    )
    replicated = groups.select(*keys, explode_outer(salts).alias("_salt"), *aggs)
    return skew_join(salted, replicated, [*keys, "_salt"], "inner").select(
        *df.columns, *aggs
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``label`` and UTF-8 ``text``.

    Null labels are skipped, and a document with several labels gets the highest.
    """
    doc_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", encode_utf8()).join(broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
