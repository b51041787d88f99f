"""N-gram trie levels and their memory-mapped file storage.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import segment_bounds, run_starts
from tillworks.llm.elias_fano import EliasFano, PackedIntegers
from tillworks.llm.frames import stored
from tillworks.llm.tasks import Columns, map_partitions

# Log values are stored as integer multiples of this step, so the error is at most half a step.
QUANTISATION_STEP = 1 / 64
# Maximum number of model files a worker caches at a time.
MAX_MAPPED_FILES = 8


class TrieLevel:
    """The trie nodes at one depth, sorted by parent and word, with quantised values for each.

    One monotone sequence points from each parent to its first child. A second stores the word ids,
    each offset by the previous parent's last entry so that it is monotone too.
    """

    def __init__(self, arrays: Sequence[np.ndarray]):
        pointers, words, *values = arrays
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)
        self._values = [PackedIntegers(column) for column in values]

    @staticmethod
    def encode(
        parents: np.ndarray, words: np.ndarray, *values: np.ndarray
    ) -> list[np.ndarray]:
        """Encode the parents, word ids and values of sorted nodes as the arrays of a level."""
        gaps = np.where(run_starts(parents), words + 1, np.diff(words, prepend=0))
        quantised = (
            PackedIntegers.encode(np.rint(column / QUANTISATION_STEP).astype(np.int64))
            for column in values
        )
        return [
            EliasFano.encode(segment_bounds(np.bincount(parents))),
            EliasFano.encode(segment_bounds(gaps)),
            *quantised,
        ]

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Look up the child for each (parent, word) pair by successor search from the parent's base; -1 if not found."""
        nodes = np.full(len(parents), -1)
        valid_indices = np.flatnonzero(parents >= 0)
        parents = parents[valid_indices]
        # Consecutive queries usually share a context, so read its range only once.
        is_new_context = run_starts(parents)
        contexts = parents[is_new_context]
        context_ids = np.cumsum(is_new_context) - 1
        base = self._words[self._pointers[contexts]]
        stop = self._pointers[contexts + 1]
        positions, is_match = self._words.successor(
            base[context_ids] + words[valid_indices] + 1
        )
        nodes[valid_indices] = np.where(
            is_match & (positions <= stop[context_ids]), positions - 1, -1
        )
        return nodes

    def value(
        self, column: int, nodes: np.ndarray, default: np.ndarray | float
    ) -> np.ndarray:
        """Return each node's value in ``column``, or ``default`` where the node is -1."""
        return np.where(
            nodes >= 0,
            self._values[column][np.maximum(nodes, 0)] * QUANTISATION_STEP,
            default,
        )


def write_arrays(folder: str, name: str, arrays: Sequence[np.ndarray]) -> None:
    """Write arrays to an Arrow file atomically, so task retries are safe."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, names=[str(index) for index in range(len(arrays))])
    filesystem.create_dir(path)
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, f"{path}/{name}.arrow")


@lru_cache(maxsize=MAX_MAPPED_FILES)
def map_arrays(folder: str, name: str) -> list[np.ndarray]:
    """Load the arrays from an Arrow file: memory-mapped if the folder is mounted, read into memory if it is remote."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{name}.arrow") as file:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        ]


def write_shards(
    df: DataFrame,
    num_shards: int,
    folder: str,
    prefix: str,
    encode: Callable[[Iterator[pa.RecordBatch]], list],
) -> None:
    """Repartition by ``shard``, apply ``encode`` to each partition and write the result as ``<prefix>-<shard>``.

    An empty shard still gets a file with no arrays, so a missing file is always an error.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        head = list(islice(batches, 1))
        write_arrays(
            folder, f"{prefix}-{shard}", encode(chain(head, batches)) if head else []
        )
        yield [[shard]]

    stored(
        map_partitions(
            df.repartitionById(num_shards, col("shard").cast("int")),
            write_partition,
            "shard long",
        )
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
