"""Helpers for measuring a job's shuffle size in a local session."""

from collections.abc import Callable
from contextlib import suppress
from glob import glob
from os.path import getsize


def without_automatic_broadcasts(spark):
    """Return a new session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size in bytes of the new shuffle files still on disk."""
    existing_files = _list_shuffle_files(spark)
    action()
    total_bytes = 0
    for file in _list_shuffle_files(spark) - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += getsize(file)
    return total_bytes


def _list_shuffle_files(spark) -> set[str]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in glob(f"{local_dir}/*/shuffle_*.data")
    }
