"""Chat formatting for supervised fine-tuning.

A declarative template says which control strings surround a turn of each role
and whether its text counts for the loss. A finite-state machine, whose state is
the role of the last turn, checks the order of turns. Control strings inside
texts are escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.llm.tables import stored


@dataclass(frozen=True)
class Template:
    """``turns``: for each role its opening and closing string and whether its text
    is trained on; ``other`` opens and closes turns of any other role, with the role
    between its first two strings. ``follows``: the roles that may follow each role
    (an empty string stands for the start). Each opening string differs."""

    turns: tuple = (("system", "<<SYS>>", "<</SYS>>", False), ("user", "[INST]", "[/INST]", False),
                    ("assistant", "<s>", "</s>", True))
    other: tuple = ("[ROLE]", "[/ROLE]", "[/TURN]")
    follows: tuple = (("", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)))

    def controls(self) -> list[str]:
        return [x for _, opening, closing, _ in self.turns for x in (opening, closing)] + list(self.other)

    def _escapes(self) -> tuple[str, str]:
        """Patterns: where a control string starts, and the rest of it."""
        starts = "".join(sorted({re.escape(x[0]) for x in self.controls()}))
        return rf"(?<=[{starts}])", f"(?={'|'.join(re.escape(x[1:]) for x in self.controls())})"

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of each control string."""
        start, rest = self._escapes()
        return F.regexp_replace(text, start + r"(\\*)" + rest, r"\\$1")

    def unescape(self, text: Column) -> Column:
        start, rest = self._escapes()
        return F.regexp_replace(text, start + r"\\(\\*)" + rest, "$1")


def _segment(text, loss) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conv_id: whether the roles are in a valid order, and the formatted
    text as segments (text, loss).

    Turns are ordered by ``turn``, nulls first; equal turns by role and text. Null
    texts are empty, null roles an empty role; turns without a conv_id form one
    conversation. Conversations with an invalid order are formatted too. Other
    columns are ignored.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("one"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    allowed = F.array(*(F.lit(f"{state}\n{role}") for state, roles in template.follows for role in roles))
    walk = F.aggregate("turns", F.lit(""), lambda state, x: F.when(
        F.array_contains(allowed, F.concat(state, F.lit("\n"), x["role"])), x["role"]).otherwise(F.lit("\n")))

    def segments(turn):
        text = template.escape(turn["text"])
        first, second, last = map(F.lit, template.other)
        parts = F.array(_segment(F.concat(first, template.escape(turn["role"]), second), False), _segment(text, False), _segment(last, False))
        for role, opening, closing, loss in template.turns:
            own = F.array(_segment(F.lit(opening), False), _segment(text, loss), _segment(F.lit(closing), False))
            parts = F.when(turn["role"] == role, own).otherwise(parts)
        return parts

    return ordered.select("conv_id", (walk != "\n").alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))


def parse_formatted(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) in a formatted text."""
    quote = re.escape
    named = "|".join(f"{quote(opening)}.*?{quote(closing)}" for _, opening, closing, _ in template.turns)
    first, second, last = template.other
    pieces = F.regexp_extract_all(formatted, F.lit(f"(?s)({named}|{quote(first)}.*?{quote(last)})"), F.lit(1))

    def turn(piece):
        middle = F.locate(second, piece)
        found = F.struct(template.unescape(F.substring(piece, len(first) + 1, middle - len(first) - 1)).alias("role"),
                         template.unescape(F.substring(piece, middle + len(second), F.char_length(piece) - middle - len(second) - len(last) + 1)).alias("text"))
        for role, opening, closing, _ in template.turns:
            inside = F.substring(piece, len(opening) + 1, F.char_length(piece) - len(opening) - len(closing))
            found = F.when(F.startswith(piece, F.lit(opening)), F.struct(F.lit(role).alias("role"), template.unescape(inside).alias("text"))).otherwise(found)
        return found

    return F.transform(pieces, turn)


def formatted_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations, write them, and describe what the written output holds."""
    written = stored(format_conversations(conversations, template), "chat-format")
    formatted = F.concat_ws("", F.transform("segments", lambda x: x["text"]))
    trained = F.concat_ws("", F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: template.unescape(x["text"])))
    read = written.select("conv_id", "valid", formatted.alias("formatted"), trained.alias("trained"))
    read = read.withColumn("turns", parse_formatted(F.col("formatted"), template))
    said = F.concat_ws("", F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"), digest(F.col("trained")).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
