"""Render each conversation once per participant, with that participant in the assistant role."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playtally.functions.columns import record
from playtally.llm.corpus import stored
from playtally.operators.joins import lookup_join
from playtally.operators.running import with_preceding_aggregates

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: `opening`, role, newline, text, `closing`, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    named_user: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape the template markers in `text` with a zero-width space to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = replace(
                text, lit(marker), lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
            )
        return text


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each conversation once per participant as `conv_id`, `participant`, `n_turns`, `text` and `mask`.

    The participant's turns get the assistant role, other speakers become named users, and system turns keep their
    role. `mask` is the loss mask: the spans of the participant's messages, including the closing marker, as
    `start` and exclusive `end` in code points.

    To bound task memory, a conversation with more than `turns_per_row` turns is split across several rows, with
    `part` numbered from 0. Concatenating their texts gives the same result for any `turns_per_row`. `offset` is the
    number of code points in the preceding parts, and each row's mask is relative to that offset.

    Turns are ordered by `turn` with nulls first, then by speaker, text prefix and text hash. Duplicate rows are
    removed. A null speaker becomes `unknown`, a null text is treated as empty, and rows with a null `conv_id` form
    one conversation. System-only conversations and empty input produce no examples. Other columns are ignored.

    Args:
        speaker_col: Name of the column that identifies the speaker.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive")
    text = coalesce(col("text").cast("string"), lit(""))
    turns_df = turns.select(
        struct("conv_id").alias("conversation"),
        record(
            turn=col("turn"),
            speaker=coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)),
            opening=left(text, lit(64)),
            text_hash=xxhash64(text),
            text=text,
        ).alias("turn"),
    )
    turn_counts = turns_df.groupBy("conversation").count()
    long_convs = stored(
        turn_counts.filter(col("count") > turns_per_row).select("conversation")
    )
    zero = lit(0).cast("long")
    short_convs = _collect_turns(
        lookup_join(turns_df, long_convs, "conversation", "left_anti").withColumn(
            "part", zero
        )
    )
    participants = explode(array_remove(array_distinct("turns.speaker"), SYSTEM))
    examples = _render_conversations(
        short_convs.withColumn("participant", participants), template
    ).withColumn("offset", zero)
    if not long_convs.isEmpty():
        long_conv_turns = stored(
            lookup_join(turns_df, long_convs, "conversation", "left_semi").distinct()
        )
        examples = examples.union(
            _render_in_parts(long_conv_turns, template, turns_per_row)
        )
    return examples.select(
        "conversation.conv_id",
        "participant",
        "part",
        "offset",
        "n_turns",
        "text",
        "mask",
    )


def _render_in_parts(
    turns_df: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Render every part of each conversation for every participant, including those with no turns in that part."""
    # Ranking splits the turns into ranges using a broadcast sample of the sort key, so keep the full text out of it.
    sort_key = col("turn").dropFields("text")
    ranked = with_preceding_aggregates(
        turns_df.withColumn("order", sort_key),
        ["conversation"],
        ["order"],
        sums={"rank": lit(1)},
    )
    parts = _collect_turns(ranked.withColumn("part", expr(f"rank DIV {turns_per_row}")))
    speakers = turns_df.select(
        "conversation", col("turn.speaker").alias("participant")
    ).distinct()
    perspectives = lookup_join(
        parts,
        speakers.filter(col("participant") != SYSTEM),
        "conversation",
        skewed_like=turns_df,
    )
    rendered = stored(_render_conversations(perspectives, template))
    return with_preceding_aggregates(
        rendered,
        ["conversation", "participant"],
        ["part"],
        sums={"offset": length("text")},
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("conversation", "part").agg(
        sort_array(collect_set("turn")).alias("turns")
    )


def _render_conversations(perspectives: DataFrame, template: ChatTemplate) -> DataFrame:
    rendered = perspectives.withColumn(
        "turns", transform("turns", lambda turn: _render_turn(turn, template))
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn["header"], turn["body"], lit("\n"))
    )
    output_cols = {
        "n_turns": size("turns"),
        "text": array_join(turn_texts, ""),
        "mask": _build_loss_mask(col("turns")),
    }
    return rendered.withColumns(output_cols).drop("turns")


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["speaker"] == col("participant")
    speaker_name = regexp_replace(template.defused(turn["speaker"]), r"\s", "_")
    user_role = concat(lit(template.named_user), speaker_name)
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(user_role)
    )
    return record(
        header=concat(lit(template.opening), role, lit("\n")),
        body=concat(template.defused(turn["text"]), lit(template.closing)),
        is_own=is_assistant,
    )


def _build_loss_mask(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        spans = when(
            turn["is_own"], array_append(acc["spans"], record(start=start, end=end))
        )
        return record(length=end + 1, spans=spans.otherwise(acc["spans"]))

    initial = record(length=0, spans=array().cast("array<struct<start int, end int>>"))
    return aggregate(turns, initial, accumulate_spans)["spans"]
