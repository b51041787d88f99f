"""Corpus-wide deduplication of long substrings.

The problem is described in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
``stretches`` losslessly reduces the corpus to the passages whose suffixes have to be compared,
and ``prefix_doubling`` sorts those suffixes up to the threshold length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, shiftleft

from tillworks.llm.arrays import segment_bounds, segment_ids, segment_sums
from tillworks.llm.frames import get_texts_by_id
from tillworks.llm.prefix_doubling import find_duplicate_positions
from tillworks.llm.stretches import reduce_passages
from tillworks.llm.tasks import Columns, to_list_array, map_texts
from tillworks.operators.joins import union_by_name

# Anchor length per reduction pass, as a fraction of the threshold. Longer anchors give finer spans but cost more.
ANCHOR_FRACTIONS = (0.36, 0.8, 0.96)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_fractions: Sequence[float] = ANCHOR_FRACTIONS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Occurrences may
    overlap and are matched against the original input, but never cross documents. Returns ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (start, stop) and the ``kept`` bytes. A span may begin or end
    inside a character. ``anchor_fractions`` only affects performance; if it is empty, every suffix is sorted.

    Texts of any length are read in full as UTF-8, and null is treated as empty. Rows with a null id are
    dropped, and rows that share an id count as one document (see ``deduplicate_by_id``). Other columns are
    ignored; empty input gives empty output.
    """
    texts = get_texts_by_id(docs)
    passages = texts.withColumn("origin", lit(0))
    duplicates = []
    for anchor_bytes in (round(fraction * min_bytes) for fraction in anchor_fractions):
        if anchor_bytes >= 8:
            duplicate_spans, passages = reduce_passages(
                passages, min_bytes, anchor_bytes
            )
            duplicates.append(duplicate_spans)
    duplicates.append(
        find_duplicate_positions(passages, min_bytes).withColumn(
            "length", lit(min_bytes)
        )
    )

    packed_span = shiftleft(col("start").cast("long"), 32) + col("length")
    spans = (
        union_by_name(*duplicates)
        .groupBy("doc_id")
        .agg(collect_list(packed_span).alias("spans"))
    )
    with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array().cast("array<long>"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"
    return map_texts(with_spans, _remove_spans, schema)


def _remove_spans(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
    """Merge the overlapping spans of each text and remove them."""
    sizes = np.array([len(text) for text in texts])
    spans = rows["spans"].flatten().to_numpy()
    text_ids = segment_ids(segment_bounds(rows["spans"].value_lengths().to_numpy()))
    # Leave a gap after each text so the spans of all texts can be merged in one pass.
    text_offsets = segment_bounds(sizes + 1)
    starts = text_offsets[text_ids] + (spans >> 32)
    starts, stops = np.sort(starts), np.sort(starts + (spans & 0xFFFFFFFF))
    is_new_span = starts > np.concatenate(([-1], stops[:-1]))
    text_ids = text_ids[is_new_span]
    starts = starts[is_new_span] - text_offsets[text_ids]
    stops = stops[np.roll(is_new_span, -1)] - text_offsets[text_ids]
    bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))

    split_points = (
        np.column_stack((starts, stops)) + segment_bounds(sizes)[text_ids, None]
    ).ravel()
    run_lengths = np.diff(split_points, prepend=0, append=sizes.sum())
    data = np.frombuffer(b"".join(texts), np.uint8)[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    offsets = segment_bounds(sizes - segment_sums(stops - starts, bounds)).astype(
        np.int32
    )
    deduped = pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return (
        rows["doc_id"],
        sizes,
        to_list_array(
            pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), bounds
        ),
        deduped,
    )
