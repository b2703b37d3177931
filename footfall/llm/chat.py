"""Chat examples by prefix-target expansion: one per assistant turn, with only that reply trainable.

An example is the conversation up to and including the reply, so the model learns every reply from
exactly the context that it would have when it answers. Built-in functions do all the work.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import join_lookup, null_as_empty


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, the role, ``separator``, the text and ``end``.

    Inside roles and texts, a backslash is put after the first character of each of these markers
    and of the ``reserved`` strings, and backslashes are doubled. So no text can pose as a turn,
    and dropping the added backslashes gives the original back.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Control strings of common tokenizers and templates.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError("control strings need two characters, and no backslash")
        markers = self.controls[:3]
        inner = "".join(marker[1:] for marker in markers)
        nested = sum(
            one.startswith(other) for one in markers for other in markers
        ) > len(markers)
        if nested or any(marker[0] in inner for marker in markers):
            raise ValueError("markers must not be able to overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        openings = "|".join(
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        )
        return F.regexp_replace(text, rf"\\|{openings}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """One formatted turn."""
        start, separator, end = map(F.lit, self.controls[:3])
        return F.concat(start, self.escape(role), separator, self.escape(text), end)

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted text, as they were given."""

        def turn(marked: Column) -> Column:
            role = F.substring_index(
                F.substring_index(marked, self.separator, 1), self.start, -1
            )
            text = F.substring_index(marked, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), turn
        )

    def trainable_text(self) -> Column:
        """The original text under the loss mask of an example."""
        length = F.col("loss_end") - F.col("loss_start")
        return self.unescape(F.substring("text", F.col("loss_start") + 1, length))


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_task: int = 64,
) -> DataFrame:
    """One example per assistant row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 0), ``n_turns``, the formatted ``text``, the mask
    ``loss_start`` to ``loss_end`` (code points, end exclusive) and ``is_whole``, true where the
    example has all turns. Turns after the last reply are in no example, unless
    ``keep_unanswered`` adds one for them whose mask is empty.

    A conversation has to fit into one row, as its last example does. Its examples together grow
    with the square of its length, so a long one is expanded by one task per ``turns_per_task``.

    A null role or text is empty, and rows without ``conv_id`` are one conversation. Rows are
    ordered by ``turn`` with null last, then by role and text; repeated rows all stay. Other
    columns are ignored, and no rows give no rows.
    """
    said = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        null_as_empty("role").alias("role"),
        null_as_empty("text").alias("text"),
    )
    lengthy = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_task).alias("lanes")
    )
    rows = turns.select("conv_id", said.alias("said"))
    conversations = (
        join_lookup(rows, lengthy.where(F.col("lanes") > 1), ["conv_id"], "said")
        .fillna({"lanes": 1})
        .withColumn(
            "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1))
        )
        .groupBy("conv_id", "lanes", "lane")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
    )

    count, n_turns = F.size("turns"), F.col("n_turns")

    def is_reply(number: Column) -> Column:
        return F.element_at("turns", number)["role"] == "assistant"

    def ending(number: Column, example: Column) -> Column:
        return F.struct(example.alias("example"), number.alias("n_turns"))

    def with_reply_length(end: Column) -> Column:
        reply = template.escape(F.element_at("turns", end["n_turns"])["text"])
        length = F.when(is_reply(end["n_turns"]), F.length(reply)).otherwise(0)
        return end.withField("reply_length", length)

    numbers = F.filter(
        F.sequence(F.lit(1), count),
        lambda n: is_reply(n) | (F.lit(keep_unanswered) & (n == count)),
    )
    # Every exploded row copies the conversation, so a lane picks its own examples beforehand.
    own = F.filter(
        F.transform(numbers, ending),
        lambda end: end["example"] % F.col("lanes") == F.col("lane"),
    )
    rendered = F.transform(
        "turns", lambda turn: template.render(turn["role"], turn["text"])
    )
    loss_end = F.length("text") - len(template.end)
    return (
        conversations.withColumn("rendered", rendered)
        .select("conv_id", "rendered", F.inline(F.transform(own, with_reply_length)))
        .withColumn("text", F.array_join(F.slice("rendered", 1, n_turns), ""))
        .select(
            "conv_id",
            "example",
            "n_turns",
            "text",
            (loss_end - F.col("reply_length")).alias("loss_start"),
            loss_end.alias("loss_end"),
            (n_turns == F.size("rendered")).alias("is_whole"),
        )
    )
