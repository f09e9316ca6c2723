"""Split conversations into training windows that fit a token budget.

Prefix sums of token counts are used to select spans of whole turns. Every window starts with the
system turn and repeats some history as context, but the loss mask covers each assistant turn in
exactly one window. Implemented entirely with native Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension, union_all
from wagerlake.core.ranking import with_position
from wagerlake.core.scratch import materialise
from wagerlake.llm.chat_template import (
    TURN_END,
    escape,
    parse_turns,
    turn_header,
    unescape,
)
from wagerlake.llm.columns import let, text_or_empty, tokens

# Template overhead per turn: three special tokens plus the role.
TOKENS_PER_TURN = 4


@dataclass(frozen=True)
class WindowLimits:
    """Limits on window size and on the history repeated from earlier turns."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    segment_turns: int = 256
    """Turns per segment. Each starts a new window, so no task needs a whole conversation."""

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("history_turns must lie between 0 and segment_turns")


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0."""
    return F.aggregate(
        values,
        F.array(F.lit(0).cast("bigint")),
        lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
    )


def _collect_sorted_turns(position: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(position.alias("position"), "turn.*")))


def _assign_segments(turns: DataFrame, limits: WindowLimits) -> DataFrame:
    """Assign each turn to its own segment and to later segments that may need it as context."""
    size = limits.segment_turns
    end_segment = f"""least((group_size - 1) DIV {size},
                            IF(position = 0 AND turn.role = 'system', NULL,
                               (position + {limits.history_turns}) DIV {size}))"""
    return (
        with_position(turns, ["turn"], ["key"])
        .withColumn("own", F.expr(f"position DIV {size}"))
        .withColumn("segment", F.explode(F.sequence("own", F.expr(end_segment))))
        .groupBy("conv_id", "segment")
        .agg(
            _collect_sorted_turns(F.col("position")).alias("turns"),
            F.count_if(F.col("segment") > F.col("own")).cast("int").alias("borrowed"),
        )
    )


def _build_segments(turns: DataFrame, limits: WindowLimits) -> DataFrame:
    """Return each segment's sorted ``turns``; the first ``borrowed`` come from earlier segments.

    Most conversations fit in a single segment and are only sorted after aggregation.
    """
    turn_counts = turns.groupBy("key").count()
    long_keys = materialise(
        turn_counts.where(F.col("count") > limits.segment_turns).select("key")
    )
    unsegmented = (
        join_dimension(turns, long_keys, "key", "left_anti")
        .groupBy("conv_id")
        .agg(_collect_sorted_turns(F.lit(0).cast("bigint")).alias("turns"))
        .selectExpr("*", "0L AS segment", "0 AS borrowed", "false AS is_segmented")
    )
    if long_keys.isEmpty():
        return unsegmented
    segmented = _assign_segments(
        join_dimension(turns, long_keys, "key", "left_semi"), limits
    )
    return unsegmented.unionByName(segmented.withColumn("is_segmented", F.lit(True)))


def _split_into_windows(
    turns: Column, sums: Column, n_context: Column, limits: WindowLimits
) -> Column:
    """Greedily split a segment into windows, given the prefix ``sums`` of its token counts."""
    n_system = ((turns[0]["role"] == "system") & (turns[0]["position"] == 0)).cast(
        "int"
    )

    def fits_budget(history_start: Column, last: Column) -> Column:
        return sums[n_system] + sums[last + 1] - sums[history_start] <= limits.tokens

    def start_span(start: Column) -> Column:
        latest_start = F.greatest(start, n_system)
        valid_starts = F.filter(
            F.sequence(
                F.greatest(start - limits.history_turns, n_system), latest_start
            ),
            lambda i: (sums[start] - sums[i] <= limits.history_tokens)
            & fits_budget(i, start),
        )
        history_start = F.coalesce(F.array_min(valid_starts), latest_start)
        return F.struct(history_start.alias("history"), start.alias("start"))

    def add_turn(spans: Column, index: Column) -> Column:
        extends_span = (index == n_system) | fits_budget(
            F.element_at(spans, -1)["history"], index
        )
        return F.when((index == n_context) | extends_span, spans).otherwise(
            F.array_append(spans, start_span(index))
        )

    def build_windows(spans: Column) -> Column:
        def build_window(span: Column, index: Column) -> Column:
            history_start = span["history"]
            start = span["start"]
            end = F.coalesce(F.get(spans, index + 1)["start"], F.size(turns))
            window_turns = F.concat(
                F.slice(turns, 1, n_system),
                F.slice(turns, history_start + 1, end - history_start),
            )
            return F.struct(
                window_turns.alias("turns"),
                (start - n_context).alias("start"),
                (n_system + start - history_start).alias("n_repeated"),
                (sums[n_system] + sums[end] - sums[history_start]).alias("n_tokens"),
            )

        return F.transform(spans, build_window)

    new_turn_indices = F.sequence(n_context, F.size(turns) - 1)
    return F.aggregate(
        new_turn_indices, F.array(start_span(n_context)), add_turn, build_windows
    )


def _render_window(turns: Column, n_repeated: Column) -> Column:
    """Render a window's ``text`` and the ``loss_spans`` of its non-repeated assistant turns."""

    def render_turn(turn: Column, index: Column) -> Column:
        return F.struct(
            turn_header(turn["role"]).alias("head"),
            escape(turn["text"]).alias("body"),
            ((turn["role"] == "assistant") & (index >= n_repeated)).alias("is_target"),
        )

    def get_loss_span(part: Column, offset: Column) -> Column:
        start = offset + F.length(part["head"])
        bounds = F.struct(
            start.alias("start"), (start + F.length(part["body"])).alias("end")
        )
        return F.when(part["is_target"], bounds)

    def assemble(parts: Column) -> Column:
        rendered = F.transform(
            parts, lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))
        )
        spans = F.zip_with(
            parts, _prefix_sums(F.transform(rendered, F.length)), get_loss_span
        )
        return F.struct(
            F.array_join(rendered, "").alias("text"),
            F.array_compact(spans).alias("loss_spans"),
        )

    return let(F.transform(turns, render_turn), assemble)


def format_chat_windows(
    conversations: DataFrame,
    limits: WindowLimits = WindowLimits(),
    turn_tokens: Column | None = None,
) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) as one row per window.

    Each row has ``conv_id``; ``first_turn``, the zero-based position of its first new turn;
    ``n_repeated``, the number of context turns before that; ``n_tokens``; ``text``; and
    ``loss_spans``, end-exclusive code point offsets into the text. The first turn of a conversation
    is its system turn if it has that role. Turns are never split: one that does not fit alongside
    the system turn gets its own window, flagged ``over_budget``. ``is_segmented`` flags all
    windows of a conversation with more than ``limits.segment_turns`` turns.

    Tokens are words and runs of punctuation, unless ``turn_tokens`` supplies tokenizer counts.
    Turns are ordered by number (nulls last), then by role and text; duplicate rows are separate
    turns. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation.
    """
    token_count = F.size(tokens()) if turn_tokens is None else F.zeroifnull(turn_tokens)
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        F.col("turn").alias("number"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (token_count + TOKENS_PER_TURN).alias("tokens"),
    )
    join_key = text_or_empty(F.concat(F.lit("#"), F.col("conv_id").cast("string")))
    turns = conversations.select("conv_id", join_key.alias("key"), turn.alias("turn"))
    segments = _build_segments(turns, limits)
    windows = let(
        _prefix_sums(F.col("turns.tokens")),
        lambda sums: _split_into_windows(
            F.col("turns"), sums, F.col("borrowed"), limits
        ),
    )
    return segments.select(
        "conv_id", "segment", "is_segmented", F.inline(windows)
    ).select(
        "conv_id",
        (F.col("segment") * limits.segment_turns + F.col("start")).alias("first_turn"),
        "n_repeated",
        "n_tokens",
        (F.col("n_tokens") > limits.tokens).alias("over_budget"),
        "is_segmented",
        F.inline(F.array(_render_window(F.col("turns"), F.col("n_repeated")))),
    )


def audit_chat_windows(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its window texts and loss masks, and compute checksums.

    ``turns_sha256`` hashes the role, newline, text and newline of every turn, and ``loss_sha256``
    all text in the loss spans, so both can be reconciled with the source. Partial SHA-256 hashes
    cannot be merged, so unlike formatting, this needs each conversation in a single row.

    Single-segment conversations are parsed in the task that formatted them. Only the windows of
    segmented conversations are shuffled again.
    """
    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        new_turns, lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    targets = F.transform(
        "loss_spans",
        lambda s: unescape(F.substr(text, s["start"] + 1, s["end"] - s["start"])),
    )
    parsed = F.struct(
        "first_turn", lines.alias("lines"), F.array_join(targets, "").alias("loss")
    )
    per_conversation = union_all(
        subset.groupBy("conv_id").agg(
            F.sort_array(F.collect_list(parsed)).alias("read"),
            F.sum(F.length(text)).alias("formatted_chars"),
        )
        for subset in (windows.where("NOT is_segmented"), windows.where("is_segmented"))
    )
    return per_conversation.selectExpr(
        "conv_id",
        "bigint(size(flatten(read.lines))) AS n_turns",
        "sha2(array_join(flatten(read.lines), ''), 256) AS turns_sha256",
        "bigint(length(array_join(read.loss, ''))) AS loss_chars",
        "sha2(array_join(read.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(read)) AS n_windows",
    )
