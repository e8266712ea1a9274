"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Each assistant turn becomes a separate training example. The example includes all earlier turns as context, and
its loss mask covers only that reply.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    least,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    when,
)

# A conversation's examples are generated in shards of about this many characters, distributed across tasks.
SHARD_CHARS = 2**22


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``start``, the role, ``separator``, the text and ``end``.

    These markers and the ``reserved`` strings are escaped in roles and text by inserting a backslash after their
    first character. Literal backslashes are doubled.
    """

    start: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        markers = [self.start, self.separator, self.end]
        for first, second in product(markers, repeat=2):
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or sum(first in marker for marker in markers) > 1:
                raise ValueError(f"the marker {first!r} overlaps or repeats a marker")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text."""
        pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\|{pattern}", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of turns with unescaped ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                split_part(turn, lit(self.separator), lit(part)) for part in (1, 2)
            )
            role = substr(role, lit(len(self.start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    share_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per turn of ``target_role``.

    Each example has ``conv_id``, ``n_turns``, ``is_last`` (whether it spans the whole conversation), ``text``, and a
    loss mask given by ``loss_start`` (zero-based) and ``loss_length``, in code points. The mask covers the escaped
    reply. With ``keep_unanswered``, a conversation ending with another role also yields an example with an empty mask.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by role and text;
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Nothing is
    truncated, so each conversation must fit in one row, like its last example. Other columns are ignored. Empty
    input produces empty output.
    """
    transcripts = _format_transcripts(turns, template, target_role, keep_unanswered)
    is_short = col("example_chars") <= share_chars
    num_shards = least(ceil(col("example_chars") / share_chars), size("targets"))
    sharded = (
        transcripts.where(~is_short)
        .withColumn("share", explode(sequence(lit(0), num_shards - 1)))
        .withColumn(
            "targets",
            F.filter(
                "targets", lambda _, position: position % num_shards == col("share")
            ),
        )
        .repartition("conv_id", "share")
        .drop("share")
    )
    return (
        transcripts.where(is_short)
        .unionByName(sharded)
        .select("conv_id", "transcript", inline("targets"))
        .select(
            "conv_id",
            "n_turns",
            "is_last",
            left("transcript", col("stop").cast("int")).alias("text"),
            (col("stop") - len(template.end) - col("loss_length")).alias("loss_start"),
            "loss_length",
        )
    )


def masked_text(examples: DataFrame) -> Column:
    """Return the substring covered by each example's loss mask, still escaped."""
    return substring(
        examples["text"],
        examples["loss_start"].cast("int") + 1,
        examples["loss_length"].cast("int"),
    )


def _format_transcripts(
    turns: DataFrame, template: ChatTemplate, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and collect the ``targets`` where its examples end, using a single shuffle."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    formatted_turn = concat(
        lit(template.start),
        template.escape(col("role")),
        lit(template.separator),
        "body",
        lit(template.end),
    )
    formatted_df = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("body", template.escape(col("text")))
        .select(
            "conv_id",
            formatted_turn.alias("written"),
            (col("role") == target_role).alias("is_trained"),
            when(col("role") == target_role, length("body"))
            .otherwise(0)
            .cast("long")
            .alias("loss_length"),
            row_number().over(turn_window).cast("long").alias("n_turns"),
            lead("role").over(turn_window).isNull().alias("is_last"),
            F.sum(length(formatted_turn)).over(cumulative_window).alias("stop"),
        )
    )
    is_target = col("is_trained") | (col("is_last") & lit(keep_unanswered))
    target = when(is_target, struct("n_turns", "is_last", "stop", "loss_length"))
    return formatted_df.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(collect_list(target)).alias("targets"),
        F.sum(when(is_target, col("stop"))).alias("example_chars"),
    )
