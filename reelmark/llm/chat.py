"""Deduplicate logged conversations by prefix and render them as training text.

Chat services often log the full history with each reply. Training on all of those snapshots would
repeat a conversation's first turn once for every later turn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.columns import digest
from reelmark.operators.joins import lookup
from reelmark.operators.ordering import number_rows_per_key
from reelmark.sources.scratch import materialize

TURNS_PER_PART = 1_024
UNKNOWN_ROLE = "unknown"
_TURN_KEY = ["conv_id", "turn", "role", "content"]
_HASH_HALVES = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text, and the roles to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation in ``turns`` (conv_id, turn, role, text) that is not a prefix of a longer one.

    Conversations are compared by their sequence of roles and texts; among duplicates, the lowest id is kept.
    The result has ``conv_id``, ``part``, ``n_copies`` (identical conversations), ``n_turns``, ``text`` and
    ``trained_spans``: the code point ranges of the trained roles' texts, including closing delimiters. Each
    conversation produces one row (part 0) unless it exceeds ``turns_per_part`` turns, in which case it is
    split into parts that concatenate, in order, to the full text.

    Turns are ordered by turn number (nulls last), then role, then a hash of the text. Duplicate rows count
    once. A null role becomes "unknown" and a null text becomes empty. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored.
    """
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    messages = messages.withColumn("content", digest("text"))
    sort_keys = [F.asc_nulls_last("turn"), "role", "content"]
    numbered = number_rows_per_key(
        messages.select(_TURN_KEY).distinct(), ["conv_id"], sort_keys, "position"
    )
    turn_index = materialize(
        numbered.withColumn("part", F.floor((F.col("position") - 1) / turns_per_part))
    )

    # Only long conversations need a part lookup (the default is part 0), so most text is shuffled only once.
    later_parts = materialize(turn_index.filter(F.col("part") > 0).drop("position"))
    with_parts = lookup(messages, later_parts, _TURN_KEY, "left").fillna({"part": 0})
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "role", "content", "text"
    )
    grouped = (
        with_parts.join(
            _drop_prefix_conversations(_compute_prefix_hashes(turn_index)),
            ["conv_id", "part"],
        )
        .groupBy("conv_id", "part", "n_copies")
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    )
    return grouped.select(
        "conv_id",
        "part",
        "n_copies",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _training_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _compute_prefix_hashes(turn_index: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the conversation prefix ending at each turn, and an ``is_last`` flag.

    The hash is a cumulative XOR of per-turn hashes of position, role and text. It is computed within each
    part and then across part totals, so no window partition holds all turns of a long conversation.
    """
    turn_hashes = turn_index.select(
        "conv_id",
        "part",
        "position",
        *[
            F.xxhash64(F.lit(half), "position", "role", "content").alias(half)
            for half in _HASH_HALVES
        ],
    )
    by_part = Window.partitionBy("conv_id").orderBy("part")
    part_prefixes = (
        turn_hashes.groupBy("conv_id", "part")
        .agg(
            F.max("position").alias("last"),
            *[F.bit_xor(half).alias(half) for half in _HASH_HALVES],
        )
        .select(
            "conv_id",
            "part",
            F.when(F.lead("part").over(by_part).isNull(), F.col("last")).alias("last"),
            *[
                F.bit_xor(half)
                .over(by_part)
                .bitwiseXOR(F.col(half))
                .alias(f"{half}_before")
                for half in _HASH_HALVES
            ],
        )
    )
    by_position = Window.partitionBy("conv_id", "part").orderBy("position")
    return turn_hashes.join(part_prefixes, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        F.col("position").eqNullSafe(F.col("last")).alias("is_last"),
        *[
            F.bit_xor(half)
            .over(by_position)
            .bitwiseXOR(F.col(f"{half}_before"))
            .alias(half)
            for half in _HASH_HALVES
        ],
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the parts of distinct, non-prefix conversations. Both sides of the anti-join are unique by hash."""
    conversations = (
        prefixes.filter("is_last")
        .groupBy(_HASH_HALVES)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_copies"),
            F.max("part").alias("last_part"),
        )
    )
    proper_prefixes = prefixes.filter(~F.col("is_last")).select(_HASH_HALVES).distinct()
    parts = F.explode(F.sequence(F.lit(0), "last_part")).alias("part")
    return conversations.join(proper_prefixes, _HASH_HALVES, "left_anti").select(
        "conv_id", parts, "n_copies"
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        _render_header(turn, template), turn["text"], F.lit(template.after_text)
    )


def _training_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        end = acc["length"] + F.length(_render_turn(turn, template))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"].isin(*template.trained_roles), appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
