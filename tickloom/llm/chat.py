"""Convert conversations into training examples: one per assistant reply, with all earlier turns as context.

    [SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/TEXT]

Markers inside a message are escaped with a backslash after their first character, or one more if backslashes are
already there. This prevents turn injection, is fully reversible, and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening and closing markers for each known role.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Opening marker, role/text separator and closing marker for any other role.
FALLBACK_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROL_STRINGS = (
    "<s>",
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
)

_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)
_TURN_END_PATTERN = "|".join(
    re.escape(markers[-1]) for markers in (*TURN_MARKERS.values(), FALLBACK_MARKERS)
)


def build_prefix_examples(
    turns: DataFrame, *, keep_unanswered: bool = False, examples_per_task: int = 32
) -> DataFrame:
    """Build one training example per assistant row of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``example`` (zero-based), ``n_examples``, the formatted ``text``, and the loss mask: the
    zero-based character range ``[loss_start, loss_end)`` covering the last reply without its markers. With
    ``keep_unanswered``, a conversation that does not end in a reply gets a final example with an empty mask.

    Turns are ordered by turn number (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows are separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.

    A conversation must fit in one row, since its last example contains all of it. Total output size is quadratic in
    conversation length, so its examples are generated across tasks in batches of ``examples_per_task``.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def get_prefix_length(turn: Column, index: Column) -> Column:
        is_last = index == F.size("turns") - 1
        return F.when(
            (turn["role"] == "assistant") | (is_last & F.lit(keep_unanswered)),
            index + 1,
        )

    rendered = conversations.select(
        "conv_id",
        F.transform(
            "turns", lambda turn: _render_turn(turn["role"], turn["text"])
        ).alias("pieces"),
        F.array_compact(F.transform("turns", get_prefix_length)).alias("lengths"),
    )
    batch_starts = F.sequence(
        F.lit(0), F.greatest(F.size("lengths") - 1, F.lit(0)), F.lit(examples_per_task)
    )
    batches = rendered.withColumn("first", F.explode(batch_starts)).repartition(
        "conv_id", "first"
    )
    prefix_lengths = F.posexplode(
        F.slice("lengths", F.col("first") + 1, examples_per_task)
    ).alias("step", "length")
    examples = batches.select("*", prefix_lengths).select(
        "conv_id",
        (F.col("first") + F.col("step")).alias("example"),
        F.size("lengths").alias("n_examples"),
        F.array_join(F.slice("pieces", 1, F.col("length")), "").alias("text"),
        F.element_at("pieces", F.col("length")).alias("last"),
    )

    opening, closing = TURN_MARKERS["assistant"]
    is_reply = F.col("last").startswith(opening)
    end = F.length("text")
    return examples.withColumns(
        {
            "loss_start": F.when(
                is_reply, end - F.length("last") + len(opening)
            ).otherwise(end),
            "loss_end": F.when(is_reply, end - len(closing)).otherwise(end),
        }
    ).drop("last")


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        opening, separator, _ = FALLBACK_MARKERS
        role = unescape(
            F.substr(F.substring_index(turn, separator, 1), F.lit(len(opening) + 1))
        )
        text = F.substring_index(turn, separator, -1)
        for name, (marker, _) in TURN_MARKERS.items():
            role = F.when(turn.startswith(marker), name).otherwise(role)
            text = F.when(
                turn.startswith(marker), F.substr(turn, F.lit(len(marker) + 1))
            ).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, _TURN_END_PATTERN), ""), parse_turn
    )


def escape(text: Column) -> Column:
    """Escape all ``CONTROL_STRINGS`` in ``text``."""
    return F.regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped with ``escape``."""
    return F.regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def _render_turn(role: Column, text: Column) -> Column:
    opening, separator, suffix = map(F.lit, FALLBACK_MARKERS)
    prefix = F.concat(opening, escape(role), separator)
    for name, markers in TURN_MARKERS.items():
        prefix, suffix = (
            F.when(role == name, marker).otherwise(fallback)
            for marker, fallback in zip(markers, (prefix, suffix))
        )
    return F.concat(prefix, escape(text), suffix)
