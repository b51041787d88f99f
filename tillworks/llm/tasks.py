"""Helpers for running NumPy code inside Spark tasks, on size-bounded slices of text."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import segment_bounds, run_bounds
from tillworks.session import get_shared_folder
from tillworks.sources.files import HadoopFileSystem

SLICE_BYTES = 1 << 20
# Added to each row's size, so that the row count of a slice stays bounded even for tiny texts.
_ROW_OVERHEAD_BYTES = 256
# Executors hold several off-heap copies of a batch, so default to small batches unless the session sets a limit.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

Columns = Sequence[np.ndarray | pa.Array | list]

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary").alias(column)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. It must yield columns in ``schema`` order."""
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of rows and their ``text`` values, which must come from ``encode_utf8``.

    A slice holds about ``slice_bytes`` of text. Slices end on row boundaries, so a longer text is never split.
    """

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(column).to_numpy()
                for column in batch.columns
                if column.type == pa.binary()
            )
            for start, stop in pairwise(
                run_bounds(
                    segment_bounds(sizes + _ROW_OVERHEAD_BYTES)[:-1] // slice_bytes
                )
            ):
                batch_slice = batch.slice(start, stop - start)
                yield func(batch_slice, batch_slice["text"].to_pylist())

    return map_partitions(df, process_slices, schema)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Split sorted batches wherever one of the integer ``keys`` changes, yielding (key values, slice) pairs."""
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(run_bounds(*key_columns)):
            yield tuple(int(column[start]) for column in key_columns), batch.slice(
                start, stop - start
            )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the segments of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow list array; the inverse of ``to_list_array``."""
    return column.flatten().to_numpy(), segment_bounds(
        column.value_lengths().to_numpy()
    )


def _ship_library(spark: SparkSession) -> None:
    """Ship the library's code to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        with zipfile.ZipFile(
            buffer := BytesIO(), "w", strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        fs = HadoopFileSystem(spark, get_shared_folder(spark))
        path = fs.absolute(
            f"{fs.folder_until_exit(get_shared_folder(spark))}/{package_dir.name}-code.zip"
        )
        fs.write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
