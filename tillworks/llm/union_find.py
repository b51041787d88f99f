"""Connected components: union-find within each task, then a distributed merge of the resulting forests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.tasks import Columns, map_partitions
from tillworks.operators.components import component_roots


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union ``src[i]`` with ``dst[i]``; return the non-root nodes and their roots (the smallest id in each set)."""
    nodes, edges = np.unique(np.concatenate((src, dst)), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Given materialised edges (node, root), return each ``node`` with the smallest id in its component as ``root``.

    The roots themselves are omitted. Each task buffers at most roughly ``links_per_task`` edges.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edge_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.concatenate(
                (edge_buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]),
                axis=1,
            )
            if edge_buffer.shape[1] >= links_per_task:
                yield union_find(*edge_buffer)
                edge_buffer = edge_buffer[:, :0]
        yield union_find(*edge_buffer)

    num_partitions = edges.count() // links_per_task + 1
    return component_roots(
        map_partitions(
            edges.coalesce(num_partitions), build_forests, "node long, root long"
        )
    )
