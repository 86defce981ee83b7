"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history with every request stores each chat many times, with each
snapshot a prefix of the next. Every turn gets a 128-bit rolling hash of the preceding turns,
updated by XOR with a hash of the turn and its position. A conversation whose full hash matches one
of these is a prefix of another and is removed by an anti-join. This step shuffles only hashes, and
only the remaining conversations are rendered. Everything runs as native Spark expressions.

The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Only the relative order of turn
numbers matters. Null turns sort first, ties are broken by content, and duplicate rows count once.
Roles are trimmed and lowercased; a missing role becomes ``unknown`` and null text becomes empty.
Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input produces empty
output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.llm.common.rows import digest
from coverlake.llm.common.spans import spans_or_empty, span
from coverlake.llm.common.stages import materialize_stage

# Conversations of any length are hashed and rendered in parts of roughly this many turns.
TURNS_PER_PART = 1024

# Columns that identify a part and define its sort order within a conversation.
_PART_KEYS = ["conv_id", "from_turn", "slice"]
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        """Render the opening marker and role that precede a turn's text."""
        return F.concat(F.lit(self.opening), self._defused(role), F.lit("\n"))

    def body(self, text: Column) -> Column:
        """Render a turn's text followed by the closing marker."""
        return F.concat(self._defused(text), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so chat content cannot inject a turn."""
        for marker in filter(None, (self.opening, self.closing)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate conversations by prefix and render them with ``template``.

    Returns one row per ``conv_id`` and zero-based ``part``. A part covers ``part_turns`` turn
    numbers; if ties would push it over that many turns, each turn number gets its own parts. Each
    row has ``n_turns``, ``n_copies`` (see ``find_maximal_conversations``), the rendered ``text``
    and ``loss_spans``, the character spans of the trained role's text including closing markers.
    """

    def render_turn(turn: Column) -> Column:
        return F.struct(
            turn["turn"].alias("turn"),
            digest(turn["role"], turn["text"]).alias("content"),
            template.header(turn["role"]).alias("header"),
            template.body(turn["text"]).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    turns = _assign_turns_to_parts(chat_log, part_turns)
    parts = _compute_prefix_hashes(turns)
    deduped_parts = materialize_stage(
        parts.select(*_PART_KEYS, "part").join(_deduplicate_by_prefix(parts), "conv_id")
    )
    distinct_turns = F.collect_set(F.struct("turn", "role", "text")).alias("turns")
    turns_by_part = (
        turns.groupBy(*_PART_KEYS).agg(distinct_turns).join(deduped_parts, _PART_KEYS)
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn["header"], turn["body"], F.lit("\n"))
    )
    return turns_by_part.withColumn(
        "turns", F.sort_array(F.transform("turns", render_turn))
    ).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(turn_texts, "").alias("text"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def find_maximal_conversations(
    chat_log: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is not a prefix of a longer one.

    Identical conversations are deduplicated to the smallest id and counted in ``n_copies``.
    """
    return _deduplicate_by_prefix(
        _compute_prefix_hashes(_assign_turns_to_parts(chat_log, part_turns))
    )


def _assign_turns_to_parts(chat_log: DataFrame, part_turns: int) -> DataFrame:
    """Normalize each turn and add its ``content`` hash and part keys.

    Tied turns are sorted by that hash, so bucketing by hash range splits them evenly and in order.
    """
    role = F.coalesce(F.nullif(F.lower(F.trim("role")), F.lit("")), F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    turns = chat_log.filter("conv_id is not null").select(
        "conv_id",
        F.expr(f"greatest(turn, 0) div {part_turns} * {part_turns}").alias("from_turn"),
        "turn",
        digest(role, text).alias("content"),
        role.alias("role"),
        text.alias("text"),
    )
    num_slices = F.col("slices")
    split_from_turn = F.when(
        num_slices.isNotNull(), F.coalesce("turn", F.lit(-(1 << 63)))
    )
    hash_fraction = F.shiftright("content.high", 11) / float(1 << 53) + 0.5
    return turns.join(
        _find_oversized_ranges(turns, part_turns), ["conv_id", "from_turn"], "left"
    ).withColumns(
        {
            "from_turn": split_from_turn.otherwise(F.col("from_turn")),
            "slice": F.when(
                num_slices > 1, F.floor(hash_fraction * num_slices)
            ).otherwise(0),
        }
    )


def _find_oversized_ranges(turns: DataFrame, part_turns: int) -> DataFrame:
    """Find turn ranges with over ``part_turns`` turns, and the ``slices`` needed to split ties."""
    range_keys = ["conv_id", "from_turn"]
    # Prefilter by row count, which reads no text and almost always rules out every range.
    candidate_ranges = materialize_stage(
        turns.groupBy(*range_keys).count().filter(F.col("count") > part_turns)
    )
    candidate_turns = turns.join(candidate_ranges, range_keys, "left_semi")
    tie_counts = candidate_turns.groupBy(*range_keys, "turn").agg(
        F.count_distinct("content").alias("tied")
    )
    num_slices = F.when(F.sum("tied") > part_turns, F.ceil(F.max("tied") / part_turns))
    return materialize_stage(
        tie_counts.groupBy(*range_keys)
        .agg(num_slices.alias("slices"))
        .filter("slices is not null")
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each part's conversation prefix ``hashes``, before each turn and after the last."""

    def xor_hashes(left: Column, right: Column) -> Column:
        return F.struct(
            *(left[half].bitwiseXOR(right[half]).alias(half) for half in _HASH_HALVES)
        )

    def append_prefix_hash(hashes: Column, turn_hash: Column) -> Column:
        return F.array_append(hashes, xor_hashes(F.element_at(hashes, -1), turn_hash))

    content_hashes = F.sort_array(F.collect_set(F.struct("turn", "content")))["content"]
    parts = materialize_stage(
        turns.groupBy(*_PART_KEYS).agg(content_hashes.alias("contents"))
    )
    numbered_parts = _with_preceding_totals(
        parts, part=F.sum(F.lit(1)), position=F.sum(F.size("contents"))
    )
    turn_hashes = F.transform(
        "contents", lambda content, i: digest(F.col("position") + i, content)
    )
    zero_hash = F.struct(*(F.lit(0).cast("long").alias(half) for half in _HASH_HALVES))
    part_hash = F.aggregate("steps", zero_hash, xor_hashes)
    with_start_hash = _with_preceding_totals(
        numbered_parts.withColumn("steps", turn_hashes),
        **{half: F.bit_xor(part_hash[half]) for half in _HASH_HALVES},
    )
    hashes = F.aggregate("steps", F.array(F.struct(*_HASH_HALVES)), append_prefix_hash)
    return with_start_hash.select(*_PART_KEYS, "part", hashes.alias("hashes"))


def _with_preceding_totals(parts: DataFrame, **aggregates: Column) -> DataFrame:
    """Add ``aggregates`` computed over the preceding parts of the same conversation.

    They default to 0 for the first part, so the joined table has rows only for long conversations.
    """
    window = Window.partitionBy("conv_id").orderBy(*_PART_KEYS)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = (
        aggregate.over(preceding).alias(name) for name, aggregate in aggregates.items()
    )
    with_totals = parts.join(
        materialize_stage(parts.select(*_PART_KEYS, *columns).dropna()),
        _PART_KEYS,
        "left",
    )
    return with_totals.withColumns({name: F.zeroifnull(name) for name in aggregates})


def _deduplicate_by_prefix(parts: DataFrame) -> DataFrame:
    proper_prefix_hashes = F.slice("hashes", 1, F.size("hashes") - 1)
    prefixes = parts.select(
        F.explode_outer(proper_prefix_hashes).alias("hash")
    ).distinct()
    return (
        parts.groupBy("conv_id")
        .agg(F.max_by(F.element_at("hashes", -1), "part").alias("hash"))
        .groupBy("hash")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes, "hash", "left_anti")
        .select("conv_id", "n_copies")
    )


def _loss_spans(turns: Column) -> Column:
    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        stop = start + F.length(turn["body"])
        extended_spans = F.array_append(acc["spans"], span(start, stop))
        spans = F.when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((stop + 1).alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"), spans_or_empty(F.lit(None)).alias("spans")
    )
    return F.aggregate(turns, initial, accumulate_turn)["spans"]
