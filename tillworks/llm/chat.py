"""Format chat logs as training text, deduplicating conversation snapshots.

A service that logs the full history with every request stores a conversation once per exchange,
each copy a prefix of the next. Training on all of them would repeat the opening turns many times.
A rolling hash identifies every prefix of every conversation, and an anti-join drops conversations
whose hash matches a prefix of a longer one. Only the remaining conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    md5,
    min_by,
    replace,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillworks.llm.frames import stored, with_group_aggregates
from tillworks.operators.joins import skew_join
from tillworks.operators.ordering import with_position, with_running_totals

_MAX_TURN = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "digest"]
_HASH_COLUMNS = ("first_hash", "second_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, so the text cannot inject a turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Deduplicate and render conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact
    duplicates the smallest id is kept, and ``copies`` counts them. Returns ``conv_id``, ``segment``,
    ``n_turns``, ``copies``, ``text`` and ``trained_spans``: the zero-based, half-open character ranges
    of the trained roles' messages, including the end marker. Each row holds up to ``turns_per_segment``
    turns; longer conversations continue in segments 1, 2 and so on, so no task has to collect one whole.

    Turn numbers are used only for ordering. Nulls sort last, and ties are broken by digest.
    Duplicate rows count once. A null role becomes ``unknown`` and a null text becomes empty. Rows with
    a null ``conv_id`` are dropped. Other columns are ignored; empty input gives empty output.
    """
    turns = conversations.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = turns.withColumn(
        "digest", unhex(md5(concat_ws(":", length("role"), "role", "text")))
    )
    prefixes = stored(_with_prefix_hashes(turns.select(_TURN_KEY).distinct()))
    maximal_turns = skew_join(
        prefixes.select(*_TURN_KEY, "depth"),
        _find_maximal_conversations(prefixes),
        "conv_id",
        "inner",
    )
    return _render(
        turns.join(stored(maximal_turns), _TURN_KEY), template, turns_per_segment
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``depth``, an ``is_last`` flag, and two hashes of the prefix ending at that turn.

    Each rolling hash is a running sum of (depth, turn) hashes. The sum runs over the whole sorted
    table and each conversation's starting offset is subtracted, which scales to any conversation length.
    """
    numbered = with_position(turns, _TURN_KEY, "position")
    numbered = with_group_aggregates(
        numbered,
        ["conv_id"],
        "position",
        first=F.min("position"),
        last=F.max("position"),
    )
    depth = col("position") - col("first")
    terms = {
        name: xxhash64(lit(name), depth, "digest").cast("decimal(28,0)")
        for name in _HASH_COLUMNS
    }
    running_totals = stored(with_running_totals(numbered, ["position"], **terms))
    offsets = {
        f"before_{name}": min_by(col(name) - term, "position")
        for name, term in terms.items()
    }
    return with_group_aggregates(
        running_totals, ["conv_id"], "position", **offsets
    ).select(
        *_TURN_KEY,
        depth.alias("depth"),
        (col("position") == col("last")).alias("is_last"),
        *((col(name) - col(f"before_{name}")).alias(name) for name in _HASH_COLUMNS),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` and ``copies`` for each distinct conversation that is not a proper prefix."""
    keys = ["depth", *_HASH_COLUMNS]
    conversations = (
        prefixes.where("is_last")
        .groupBy(keys)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
    )
    proper_prefixes = prefixes.where("NOT is_last").select(keys).distinct()
    return conversations.join(proper_prefixes, keys, "left_anti").select(
        "conv_id", "copies"
    )


def _render(
    turns: DataFrame, template: ChatTemplate, turns_per_segment: int
) -> DataFrame:
    rendered = struct(
        "depth",
        concat(lit(template.start), template.defused(col("role")), lit("\n")).alias(
            "head"
        ),
        concat(template.defused(col("text")), lit(template.end)).alias("body"),
        col("role").isin(*template.trained_roles).alias("trained"),
    )
    segment = expr(f"depth div {turns_per_segment}").alias("segment")
    segments = turns.select("conv_id", segment, "copies", rendered.alias("turn"))
    segments = segments.groupBy("conv_id", "segment", "copies").agg(
        sort_array(collect_set("turn")).alias("turns")
    )
    lines = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit("\n"))
    )
    return segments.select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        "copies",
        array_join(lines, "").alias("text"),
        _loss_mask_spans(col("turns")).alias("trained_spans"),
    )


def _loss_mask_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        stop = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct((stop + 1).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,stop:int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]
