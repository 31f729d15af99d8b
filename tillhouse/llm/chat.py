"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Each assistant turn becomes a separate training example: earlier turns are context, and the loss covers only its text.
Turns are formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control tokens in the text, including any that already
look escaped, are escaped with a backslash after the ``<``. This prevents turn injection and is fully reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_CONTROL_TOKEN_SUFFIX_PATTERN = r"\|(?:im_start|im_end|endoftext)\|>"


def escape(text: Column) -> Column:
    """Escape control tokens in ``text``, leaving everything else unchanged."""
    return F.regexp_replace(text, rf"<(\\*+{_CONTROL_TOKEN_SUFFIX_PATTERN})", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, rf"<\\(\\*+{_CONTROL_TOKEN_SUFFIX_PATTERN})", "<$1")


def expand_conversations(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    targets_per_task: int = 32,
) -> DataFrame:
    """Build one example per ``target_role`` turn in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns``, the formatted ``text``, the loss span ``[loss_start, loss_end)`` in code points,
    and ``is_whole``, which is true if the example covers the full conversation. With ``keep_unanswered``, a
    conversation that ends with another role also produces a full-length example with an empty loss span.

    Each conversation is concatenated into one string, as its last example is. Total output size is quadratic in
    conversation length, so slicing is distributed in batches of ``targets_per_task`` examples. Nothing is truncated.

    A null text or role is treated as empty. Null turns sort last, with ties broken by role and text. Duplicate rows
    are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    turn_header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    formatted_turn = F.concat(turn_header, escape(F.col("text")), F.lit(TURN_END))
    formatted_df = turns_df.select("conv_id", "turn", role, text).withColumn(
        "formatted", formatted_turn
    )
    formatted_df = formatted_df.withColumns(
        {
            "n_turns": F.count("*").over(cumulative_window),
            "end": F.sum(F.length("formatted")).over(cumulative_window),
        }
    )
    loss_start = F.col("end") - F.length("formatted") + F.length(turn_header)
    target = F.struct("n_turns", "end", loss_start.alias("loss_start"))
    conversations_df = formatted_df.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))["formatted"],
            "",
        ).alias("whole"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == target_role, target))
        ).alias("targets"),
        F.max("n_turns").alias("all_turns"),
        F.max("end").alias("length"),
    )
    if keep_unanswered:
        empty_loss_start = (F.col("length") - len(TURN_END)).alias("loss_start")
        empty_target = F.struct(
            F.col("all_turns").alias("n_turns"),
            F.col("length").alias("end"),
            empty_loss_start,
        )
        is_answered = F.array_contains("targets.n_turns", F.col("all_turns"))
        targets = F.when(is_answered, F.col("targets")).otherwise(
            F.array_append("targets", empty_target)
        )
        conversations_df = conversations_df.withColumn("targets", targets)

    return _explode_targets(conversations_df, targets_per_task).select(
        "conv_id",
        "n_turns",
        F.left("whole", F.col("end").cast("int")).alias("text"),
        "loss_start",
        (F.col("end") - len(TURN_END)).alias("loss_end"),
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted ``text`` into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_START)), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.col("text").substr(start + 1, end - start))


def _explode_targets(conversations_df: DataFrame, batch_size: int) -> DataFrame:
    """Return one row per target. Only conversations with over ``batch_size`` targets are batched and repartitioned."""
    exceeds_batch_size = F.size("targets") > batch_size
    batches_df = conversations_df.filter(exceeds_batch_size)
    batches_df = batches_df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.size("targets"), F.lit(batch_size)))
    )
    batches_df = batches_df.withColumn(
        "targets", F.slice("targets", "first", batch_size)
    ).repartition("conv_id", "first")
    return (
        conversations_df.filter(~exceeds_batch_size)
        .unionByName(batches_df.drop("first"))
        .select("*", F.inline("targets"))
    )
