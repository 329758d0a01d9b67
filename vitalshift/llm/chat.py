"""Render chat logs as training text, dropping snapshots that are a prefix of a longer conversation.

A service that logs the full history with every request stores each conversation once per turn.
Rendering every snapshot would overrepresent the early turns in training. Snapshots are detected from
turn hashes, so the text itself is shuffled only for rendering.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    length,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vitalshift.llm.skew import salted_join
from vitalshift.session import materialize

# Rolling hashes are computed per chunk of this many turn numbers, to spread a huge conversation across tasks.
TURNS_PER_CHUNK = 1024

_HASH_LANES = ("low", "high")
_CHUNK_KEY = ["conv_id", "stretch"]
_TURN_ORDER = ["turn", "role", "beginning", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Escape each opening and closing marker in ``text`` by inserting a backslash before its last character."""
        for marker in filter(
            None, dict.fromkeys([self.opening.strip(), self.closing.strip()])
        ):
            text = replace(text, lit(marker), lit(f"{marker[:-1]}\\{marker[-1]}"))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render the conversations (``conv_id``, ``turn``, ``role``, ``text``) that are not a prefix of a longer one.

    Conversations are compared by their sequence of roles and texts, not by turn numbers. Identical
    conversations are deduplicated to the smallest ``conv_id`` and counted in ``n_copies``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``n_escaped``, ``text`` and ``trained_spans``: the
    ``[start, end)`` character range of each trained-role turn's text and closing marker. By default a conversation
    of any length is one row, part 0. If it may be too large for a row, set ``turns_per_part``; the parts
    concatenate to the full text, and no task has to hold all of it.

    To prevent turn injection, template markers are escaped in roles and texts, and a separator in a role is
    replaced with a space. ``n_escaped`` counts the affected turns.

    Null text is treated as empty and a null role as ``unknown``. Null turn numbers sort last, ties are broken by
    role, first character and text hash, and duplicate rows count once. Text is never truncated. Rows with a
    null ``conv_id`` are dropped, other columns are ignored, and empty input gives empty output.
    """
    cleaned = _clean_turns(turns, turns_per_chunk)
    digests = cleaned.drop("text").repartition(*_CHUNK_KEY).distinct()
    chunk_offsets = materialize(
        _sum_preceding_chunks(_sum_by_chunk(digests, {"earlier_turns": lit(1)}))
    )
    maximal = _find_maximal_conversations(_add_turn_positions(digests, chunk_offsets))
    if turns_per_part is None:
        deduplicated = (
            cleaned.repartition("conv_id")
            .join(maximal, "conv_id")
            .distinct()
            .selectExpr("*", "0L AS part")
        )
    else:
        indexed_turns = _add_turn_positions(
            cleaned.repartition(*_CHUNK_KEY).distinct(),
            salted_join(chunk_offsets, maximal, "conv_id", "stretch"),
        )
        deduplicated = indexed_turns.selectExpr(
            "*", f"position DIV {turns_per_part} AS part"
        )
    return _render_conversations(deduplicated, template)


def _clean_turns(turns: DataFrame, turns_per_chunk: int) -> DataFrame:
    filled = turns.filter(col("conv_id").isNotNull()).selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    return filled.selectExpr(
        "*",
        f"coalesce(turn DIV {turns_per_chunk}, {2**63 - 1}L) AS stretch",
        "ascii(text) AS beginning",
        "xxhash64(text) AS digest",
    )


def _cumulative_window(*partition_cols: str) -> Window:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(asc_nulls_last, _TURN_ORDER))
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _sum_by_chunk(turns: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return turns.groupBy(*_CHUNK_KEY).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )


def _sum_preceding_chunks(sums: DataFrame) -> DataFrame:
    """Replace per-chunk sums with exclusive prefix sums within each conversation."""
    window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sums.withColumns(
        {name: coalesce(F.sum(name).over(window), lit(0)) for name in sums.columns[2:]}
    )


def _add_turn_positions(turns: DataFrame, chunk_offsets: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position`` within its conversation."""
    position = (
        col("earlier_turns") + row_number().over(_cumulative_window(*_CHUNK_KEY)) - 1
    )
    return turns.join(chunk_offsets, _CHUNK_KEY).withColumn("position", position)


def _find_maximal_conversations(indexed_turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations whose hash matches no proper prefix hash.

    A prefix's rolling hash is the sum of its per-turn hashes, which include position, in each of two lanes.
    """
    turn_hashes = {
        lane: xxhash64(lit(lane), "position", "role", "digest").cast("decimal(20)")
        for lane in _HASH_LANES
    }
    sums = materialize(_sum_by_chunk(indexed_turns, turn_hashes))
    rolling_hashes = (
        (
            col(lane)
            + F.sum(turn_hashes[lane]).over(_cumulative_window(*_CHUNK_KEY))
            - turn_hashes[lane]
        ).alias(lane)
        for lane in _HASH_LANES
    )
    prefix_hashes = (
        indexed_turns.join(_sum_preceding_chunks(sums), _CHUNK_KEY)
        .select("position", *rolling_hashes)
        .filter("position > 0")
    )
    conv_hashes = sums.groupBy("conv_id").agg(
        *(F.sum(lane).alias(lane) for lane in _HASH_LANES)
    )
    deduplicated = conv_hashes.groupBy(*_HASH_LANES).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return deduplicated.join(
        prefix_hashes.select(*_HASH_LANES).distinct(), list(_HASH_LANES), "left_anti"
    ).select("conv_id", "n_copies")


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = template.escape(replace("role", lit(template.separator), lit(" ")))
    text = template.escape(col("text"))
    header = concat(lit(template.opening), role, lit(template.separator))
    body = concat(text, lit(template.closing))
    end = F.sum(length(header) + length(body)).over(
        _cumulative_window("conv_id", "part")
    )
    span = struct((end - length(body)).alias("start"), end.alias("end"))
    rendered = turns.withColumns(
        {
            "end": end,
            "written": concat(header, body),
            "span": when(col("role") == template.trained_role, span),
            "escaped": (role != col("role")) | (text != col("text")),
        }
    )
    aggregated = rendered.groupBy("conv_id", "part", "n_copies").agg(
        count("*").alias("n_turns"),
        count_if("escaped").alias("n_escaped"),
        sort_array(collect_list(struct("end", "written", "span"))).alias("turns"),
    )
    return aggregated.select(
        *("conv_id", "part", "n_turns", "n_copies", "n_escaped"),
        array_join("turns.written", "").alias("text"),
        array_compact("turns.span").alias("trained_spans"),
    )
