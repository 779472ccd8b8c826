"""Chat formatting: conversations as one marked string with a loss flag per segment.

A declarative template says how each role's turn is opened and closed, which
roles are learned from, and which role may follow which.  A finite-state
machine over the roles reports whether the turns come in a permitted order;
conversations that break it are formatted all the same and flagged, so that the
caller decides.  Control strings inside texts are escaped reversibly.

Only built-in column functions run here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written.

    A turn reads ``open_mark role close_mark text end_mark``.  ``control`` lists
    the strings with a meaning to the trainer: they never appear unescaped in a
    text.  Their first characters must not occur elsewhere in any of them, so
    that no two can overlap.
    """

    open_mark: str = "<|"
    close_mark: str = "|>"
    end_mark: str = "<|end|>"
    control: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first = {c[0] for c in self.control}
        if any(len(c) < 2 or "\\" in c or first & set(c[1:]) for c in self.control):
            raise ValueError("control strings need two or more characters, no backslash, and a first "
                             "character that occurs nowhere else in them")
        if self.open_mark not in self.control or not self.end_mark.startswith(self.open_mark):
            raise ValueError("the open mark must be a control string and begin the end mark")

    @property
    def _parts(self) -> tuple[str, str]:
        first = "".join(sorted({re.escape(c[0]) for c in self.control}))
        rest = "|".join(re.escape(c[1:]) for c in self.control)
        return f"([{first}])", f"(\\\\*)({rest})"

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of each control string, escaped ones included."""
        first, rest = self._parts
        return F.regexp_replace(text, first + rest, "$1\\\\$2$3")

    def write_role(self, role: Column) -> Column:
        """A role's name, free of bars, so that it cannot close its own mark."""
        return self.escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p")))

    def read_role(self, role: Column) -> Column:
        """Undo write_role()."""
        return F.replace(F.replace(self.unescape(role), F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))

    def unescape(self, text: Column) -> Column:
        """Undo escape()."""
        first, rest = self._parts
        return F.regexp_replace(text, first + "\\\\" + rest, "$1$2$3")


CHAT = Template()


def valid_order(roles: Column, template: Template = CHAT) -> Column:
    """Run the template's state machine over an array of roles; true if it ends in a final state."""
    moves = F.array(*[F.lit(f"{a}>{b}") for a, to in template.follows.items() for b in to])
    end = F.aggregate(roles, F.lit(""), lambda state, role: F.when(
        F.array_contains(moves, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit("broken")))
    return end.isin(*template.final)


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: conv_id, valid, segments (text, loss) and formatted.

    turns has conv_id, turn, role and text; other columns are ignored.  Turns
    stand in the order of turn, rows of one turn number in the order of role and
    text, and repeated rows stay repeated.  A null role or text is an empty
    string.  A conversation is one training example, so its turns meet in a row.
    """
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    chats = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        learned = t["role"].isin(*template.learned)
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.open_mark), template.write_role(t["role"]), F.lit(template.close_mark)),
                 F.lit(False)),
            part(template.escape(t["text"]), learned),
            part(F.lit(template.end_mark), F.lit(False)))

    out = chats.select(
        "conv_id", valid_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"))
    return out.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_chats(formatted: Column, template: Template = CHAT) -> Column:
    """Read the turns (role, text) back from a formatted conversation."""
    turns = F.split(formatted, re.escape(template.end_mark))

    def read(turn: Column) -> Column:
        at = F.instr(turn, template.close_mark)
        n = len(template.open_mark)
        return F.struct(
            template.read_role(F.substring(turn, F.lit(n + 1), at - (n + 1))).alias("role"),
            template.unescape(F.substring(turn, at + len(template.close_mark), F.length(turn))).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def chat_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format conversations and describe each by digests read back from the formatted string.

    loss_chars and loss_sha256 cover the unescaped text of the segments that
    carry the loss flag, joined without anything between.
    """
    chats = format_chats(turns, template).withColumn("turns", parse_chats(F.col("formatted"), template))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return chats.withColumn("loss_text", F.array_join(learned, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
