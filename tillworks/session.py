"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings required for correctness or skew handling. They can be changed at runtime.
REQUIRED_SETTINGS = {
    # Keep the last value for duplicate keys in a request body; by default the body is rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A stream reuses a few hundred generated classes in every micro-batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INTERMEDIATES_KEY = "tillworks.intermediates"
_intermediates_by_shared_folder: dict[str, str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the library's jobs. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("tillworks").config(
        map={**LAUNCH_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session without overriding explicitly set values."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tillworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd, which compresses hex strings better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed once and survive executor loss.

    They are written as Parquet rather than checkpointed, so downstream steps get column pruning
    and the planner gets accurate size statistics. The files are removed when the session ends.
    Set ``compact`` for better compression of rows that are mostly wallet and contract addresses.
    """
    spark = rows.sparkSession
    folder = spark.sparkContext.getLocalProperty(
        _INTERMEDIATES_KEY
    ) or _get_intermediates_folder(spark)
    path = f"{folder}/{uuid.uuid4().hex}"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=get_parquet_codec(spark) if compact else None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. A stream would otherwise fill the disk."""
    shared_folder = get_shared_folder(spark)
    with HadoopFileSystem(spark, shared_folder).temporary_folder(
        shared_folder
    ) as folder:
        spark.sparkContext.setLocalProperty(_INTERMEDIATES_KEY, folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_INTERMEDIATES_KEY, None)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_intermediates_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _intermediates_by_shared_folder:
        _intermediates_by_shared_folder[shared_folder] = HadoopFileSystem(
            spark, shared_folder
        ).folder_until_exit(shared_folder)
    return _intermediates_by_shared_folder[shared_folder]
