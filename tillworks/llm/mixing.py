"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

A source with a sampling rate of 1.4 gives each document one copy, plus an extra copy with
probability 0.4. Independent draws would miss the target word count because their variance adds up.
The pivotal method (Deville and Tillé, 1998) instead randomly transfers probability between two
undecided documents until one is decided, preserving each document's expected copies and their
combined expected word count. The other advances, so a tree reduction leaves one undecided document
per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.frames import broadcast_if_small, deduplicate_by_id, stored
from tillworks.llm.words import word_count
from tillworks.operators.joins import union_by_name
from tillworks.operators.ordering import with_position, with_running_totals


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")], "position"
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return sources.select(
        "source",
        weights[((col("position") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` and ``copies``.

    A budget of ``fraction`` times the total word count is split across sources by ``weights``
    (source, weight). Each source is capped at ``max_copies`` times its size, and any excess is
    redistributed to the others. A source's sampled word count differs from its target by at most
    half of its longest document. The result depends only on the rows and the seed, not on row order
    or partitioning.

    Null is treated as a regular source. A source without a positive weight has a target of 0. Null
    or empty text has size 0 and gets no copies. Rows with a null id are dropped and the rest are
    deduplicated by id (see ``deduplicate_by_id``). Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    doc_sizes = stored(
        deduplicate_by_id(docs).select(
            "doc_id", "source", word_count(col("text")).alias("size")
        )
    )
    sources = union_by_name(
        doc_sizes, weights.select("source", col("weight").cast("decimal(28,12)"))
    ).groupBy("source")
    sources = sources.agg(
        F.sum("size").alias("source_size"),
        count("doc_id").alias("documents"),
        F.max("weight").alias("weight"),
    )
    sources = _with_targets(
        stored(sources.where("documents > 0")), fraction, max_copies
    )
    max_doc_count = sources.agg(F.max("documents")).first()[0] or 0

    targets = broadcast_if_small(sources.withColumnRenamed("source", "of_source"))
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = doc_sizes.join(
        targets, col("source").eqNullSafe(col("of_source"))
    ).withColumn("rate", rate)
    candidates = doc_rates.where("rate % 1 > 0").select(
        "source",
        pmod(xxhash64("doc_id", lit(seed)), ceil(col("documents") / fan_in)).alias(
            "node"
        ),
        _sampling_entry(
            col("doc_id"), col("size"), col("rate") % 1 * col("size")
        ).alias("entry"),
    )
    extra_copies = _pivotal_sample(candidates, max_doc_count, fan_in, seed).withColumn(
        "extra", lit(1)
    )
    copies = floor("rate") + coalesce("extra", lit(0))
    return doc_rates.join(extra_copies, "doc_id", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to a plan from ``build_mix_plan``, preserving its id and all columns."""
    copies = broadcast_if_small(
        stored(plan.where("copies > 0").select("doc_id", "copies"))
    )
    rows = (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(copies, "doc_id")
    )
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add ``target``: the source's weight times a common scale factor, limited to the source's cap.

    Sources reach their caps in order of cap-to-weight ratio. Each source yields a candidate scale
    factor by assuming that only the preceding sources are capped. No candidate is too high and one
    is exact, so the maximum is used.
    """
    cap = col("source_size") * max_copies
    weight = col("weight")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, weight))
    ).first()
    if not total_weight:
        return sources.withColumn("target", lit(0.0))
    running_totals = with_running_totals(
        sources.where(weight > 0),
        [cap.cast("double") / weight, "source"],
        caps=cap,
        weights=weight,
    )
    remaining_words = fraction * total_words - (col("caps") - cap)
    remaining_weight = (
        lit(total_weight) - col("weights").cast("decimal(28,12)") + weight
    ).cast("double")
    scale = running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0]
    return sources.withColumn(
        "target",
        when(weight > 0, least(cap.cast("double"), scale * weight)).otherwise(0.0),
    )


def _pivotal_sample(
    candidates: DataFrame, max_doc_count: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``doc_id`` of each document selected for an extra copy, reducing about ``fan_in`` entries per node."""
    selected_dfs = []
    while max_doc_count > 1:
        nodes = candidates.groupBy("source", "node").agg(
            sort_array(collect_list("entry")).alias("entries")
        )
        entries = col("entries")
        initial = _state(F.slice(entries["doc_id"], 1, 0), entries[0])
        final = aggregate(
            F.slice(entries, 2, F.size(entries)),
            initial,
            lambda state, entry: _pivotal_step(state, entry, seed),
        )
        nodes = stored(nodes.select("source", "node", final.alias("end")))
        selected_dfs.append(nodes.select(explode("end.winners").alias("doc_id")))
        candidates = nodes.select(
            "source",
            expr(f"node div {fan_in}").alias("node"),
            col("end.held").alias("entry"),
        )
        max_doc_count = -(-max_doc_count // fan_in)
    rounded_up = candidates.where(2 * col("entry.mass") >= col("entry.size")).select(
        "entry.doc_id"
    )
    return union_by_name(rounded_up, *selected_dfs)


def _pivotal_step(state: Column, entry: Column, seed: int) -> Column:
    """Transfer mass between the pending entry and the next until one has an inclusion probability of 0 or 1."""
    pending = state["held"]
    selected_ids = state["winners"]
    total_mass = pending["mass"] + entry["mass"]
    to_pending = least(pending["size"] - pending["mass"], entry["mass"])
    to_entry = least(entry["size"] - entry["mass"], pending["mass"])
    draw = (
        shiftrightunsigned(xxhash64(pending["doc_id"], entry["doc_id"], lit(seed)), 11)
        / 2.0**53
    )

    def transfer(recipient: Column, donor: Column) -> Column:
        remainder = _sampling_entry(
            donor["doc_id"], donor["size"], total_mass - recipient["size"]
        )
        recipient_selected = _state(
            concat(selected_ids, array(recipient["doc_id"])), remainder
        )
        donor_rejected = _state(
            selected_ids,
            _sampling_entry(recipient["doc_id"], recipient["size"], total_mass),
        )
        return when(total_mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    return when(
        draw * (to_pending + to_entry) < to_entry, transfer(pending, entry)
    ).otherwise(transfer(entry, pending))


def _sampling_entry(doc_id: Column, size: Column, mass: Column) -> Column:
    """Build the struct for an undecided document. ``mass`` is its probability of an extra copy times its size."""
    return struct(doc_id.alias("doc_id"), size.alias("size"), mass.alias("mass"))


def _state(selected_ids: Column, pending: Column) -> Column:
    return struct(selected_ids.alias("winners"), pending.alias("held"))
