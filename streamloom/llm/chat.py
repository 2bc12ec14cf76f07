"""Conversations as training text.

A declarative template names the strings around each role's turns, which roles
may follow each other, and whose words are learned. A finite-state machine reads
the roles in order and reports the first turn out of turn; the text is written
either way. Control strings that occur inside a turn are escaped, so the written
text reads back to exactly the turns that went in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Marks(NamedTuple):
    """Strings before and after a turn, and whether its words are learned."""

    before: str
    after: str
    loss: bool = False


class Segment(NamedTuple):
    text: str
    loss: bool


@dataclass(frozen=True)
class Template:
    """``follows`` maps a role (empty: the start) to the roles that may come next.

    Roles that have no marks are written with ``other``, which holds their name.
    """

    roles: dict[str, Marks] = field(default_factory=lambda: {
        "system": Marks("<<SYS>>", "<</SYS>>"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", loss=True),
    })
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    other: Marks = Marks("[TURN]", "[/TURN]")

    @property
    def controls(self) -> list[str]:
        return [s for m in (*self.roles.values(), self.other) for s in (m.before, m.after)]

    def _pattern(self, backslashes: str) -> re.Pattern[str]:
        """A control string with backslashes after its first character."""
        return re.compile("|".join(f"(?<={re.escape(c[0])}){backslashes}(?={re.escape(c[1:])})" for c in self.controls))

    def escape(self, text: str) -> str:
        r"""``</s>`` becomes ``<\/s>``, and ``<\/s>`` gets one more backslash."""
        return self._pattern(r"\\*").sub(lambda m: m.group() + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\+").sub(lambda m: m.group()[1:], text)

    def violation(self, roles: list[str]) -> int | None:
        """Index of the first turn whose role may not stand there."""
        state = ""
        for k, role in enumerate(roles):
            if role not in self.follows.get(state, ()):
                return k
            state = role
        return None

    def segments(self, turns: list[tuple[str, str]]) -> list[Segment]:
        """Texts of (role, text) turns and the marks around them, with loss flags."""
        out = []
        for role, text in turns:
            marks = self.roles.get(role, self.other)
            name = "" if role in self.roles else self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
            out += [Segment(marks.before + name, False), Segment(self.escape(text), marks.loss), Segment(marks.after, False)]
        return out

    def turns(self, written: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a written text."""
        by_mark = {m.before: (role, m) for role, m in self.roles.items()} | {self.other.before: (None, self.other)}
        start, at, out = re.compile("|".join(map(re.escape, by_mark))), 0, []
        while at < len(written):
            m = start.match(written, at)
            if not m:
                raise ValueError(f"no turn starts at character {at}")
            role, marks = by_mark[m.group()]
            end = written.index(marks.after, m.end())
            text, at = written[m.end():end], end + len(marks.after)
            if role is None:
                role, _, text = text.partition("\n")
                role = re.sub(r"\\(.)", lambda x: {"n": "\n"}.get(x[1], x[1]), self.unescape(role))
            out.append((role, self.unescape(text)))
        return out


def _escaped(text: Column, template: Template) -> Column:
    """``Template.escape`` for a column."""
    return F.regexp_replace(text, template._pattern(r"\\*").pattern, r"$0\\")


def written_segments(turns: Column, template: Template) -> Column:
    """``Template.segments`` for an array of (role, text) without nulls: Spark writes the texts, no Python worker holds them."""
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        role = turn["role"]
        named = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
        before = F.concat(F.lit(template.other.before), _escaped(named, template), F.lit("\n"))
        after, loss = F.lit(template.other.after), F.lit(template.other.loss)
        for name, marks in template.roles.items():
            before = F.when(role == name, F.lit(marks.before)).otherwise(before)
            after = F.when(role == name, F.lit(marks.after)).otherwise(after)
            loss = F.when(role == name, F.lit(marks.loss)).otherwise(loss)
        return F.array(segment(before, F.lit(False)), segment(_escaped(turn["text"], template), loss), segment(after, F.lit(False)))

    return F.flatten(F.transform(turns, written))


def first_violation(turns: Column, template: Template) -> Column:
    """``Template.violation`` for an array of (role, text) without nulls."""
    def out_of_turn(turn: Column, k: Column) -> Column:
        state, allowed = F.when(k == 0, F.lit("")).otherwise(F.get(turns, k - 1)["role"]), F.lit(False)
        for before, roles in template.follows.items():
            allowed = allowed | ((state == before) & turn["role"].isin(*roles))
        return ~allowed

    return (F.nullif(F.array_position(F.transform(turns, out_of_turn), True), F.lit(0)) - 1).cast("int")


def format_conversations(rows: DataFrame, template: Template | None = None) -> DataFrame:
    """``rows(conv_id, turn, role, text)`` as one row for each conversation.

    Turns stand in order of ``turn``, those without a number last and equal ones by
    role and text; repeated rows are turns too. A null role or text counts as
    empty. ``violation`` is the index of the first turn out of turn, null if none.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    grouped = rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                                          .alias("turns"))
    template = template or Template()
    return grouped.select("conv_id", written_segments(F.col("turns"), template).alias("segments"),
                          first_violation(F.col("turns"), template).alias("violation")).select(
        "conv_id", "segments", F.array_join("segments.text", "").alias("text"), "violation")
