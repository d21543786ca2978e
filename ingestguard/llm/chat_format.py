"""Turn conversations into training text with a loss flag on every stretch.

A template says, per role, what stands before and after a turn's text and
whether the text is trained on.  A finite-state machine over the roles checks
the order of turns.  Control strings of the template that occur inside a text
are broken up with an escape mark, so they never act as markup, and reading
the output back restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Turn:
    """What stands before and after a text, and whether the text is trained on."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    ``turns`` has the roles; ``follows`` the roles that may come after each
    one ("" is the start).  A role that ``turns`` lacks is written between
    ``other`` marks, ahead of its text, which ends with ``end``.
    """

    turns: dict[str, Turn]
    follows: dict[str, tuple[str, ...]]
    other: Turn = Turn("[ROLE]", "[/ROLE]")
    end: str = "[/TURN]"
    escape: str = "\\"

    def __post_init__(self) -> None:
        for a in self.controls:
            if len(a) < 2 or self.escape in a:
                raise ValueError(f"a control string needs two characters and no escape mark: {a!r}")
            for b in self.controls:
                if (a != b and b in a) or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))):
                    raise ValueError(f"control strings overlap: {a!r} and {b!r}")

    @cached_property
    def controls(self) -> list[str]:
        return sorted({s for t in (*self.turns.values(), self.other) for s in (t.before, t.after)} | {self.end})

    def _inside(self, mark: str) -> re.Pattern:
        """The place after a control string's first character, whatever escape marks follow."""
        more = f"(?:{re.escape(self.escape)})*"
        return re.compile("|".join(f"(?<={re.escape(c[0])}){mark}(?={more}{re.escape(c[1:])})"
                                   for c in self.controls))

    @cached_property
    def _escaping(self) -> re.Pattern:
        return self._inside("")

    @cached_property
    def _unescaping(self) -> re.Pattern:
        return self._inside(re.escape(self.escape))

    def escaped(self, text: str) -> str:
        """The text with one more escape mark in every control string, broken up already or not."""
        return self._escaping.sub(lambda _: self.escape, text)

    def unescaped(self, text: str) -> str:
        return self._unescaping.sub("", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The (text, trained on) stretches of one turn."""
        turn = self.turns.get(role)
        if turn is None:
            return [(self.other.before + self.escaped(role) + self.other.after + self.escaped(text) + self.end, False)]
        if not turn.loss:
            return [(turn.before + self.escaped(text) + turn.after, False)]
        return [(turn.before, False), (self.escaped(text), True), (turn.after, False)]

    def read_turn(self, written: str) -> tuple[str, str] | None:
        """The (role, text) that a string holds, or None while its end is missing."""
        for role, turn in self.turns.items():
            if written.startswith(turn.before):
                body, after, _ = written[len(turn.before):].partition(turn.after)
                return (role, self.unescaped(body)) if after else None
        role, after, rest = written[len(self.other.before):].partition(self.other.after)
        body, end, _ = rest.partition(self.end)
        return (self.unescaped(role), self.unescaped(body)) if after and end else None


#: Instructions in brackets; the assistant's texts are trained on.
INSTRUCTION_TEMPLATE = Template(
    turns={"system": Turn("<<SYS>>", "<</SYS>>"),
           "user": Turn("[INST]", "[/INST]"),
           "assistant": Turn("<s>", "</s>", loss=True)},
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def format_conversations(conversations: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Segments in reading order: conv_id, segment (from 0), text, loss, in_order.

    Rows of a conversation are taken by turn, then role and text.  A
    conversation streams through its task, so its length needs no memory.
    ``in_order`` is false on turns whose role may not stand there; they are
    written all the same, as are repeated rows.  Null texts and roles are
    empty; rows without a conv_id form one conversation.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, number = object(), "", 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, state, number = conv_id, "", 0
                role = role or ""
                in_order, state = role in template.follows.get(state, ()), role
                for part, loss in template.segments(role, text or ""):
                    rows.append((conv_id, number, part, loss, in_order))
                    number += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.bool_(),
                                                             pa.bool_()))],
                ["conv_id", "segment", "text", "loss", "in_order"])

    return (conversations.select("conv_id", "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(write, "conv_id bigint, segment bigint, text string, loss boolean, in_order boolean"))


def read_conversations(segments: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Digests of what formatted segments hold, one row per conversation.

    conv_id, n_turns; turns_sha256 of role, newline, text, newline per turn;
    loss_chars and loss_sha256 of all text under the loss flag, unescaped;
    formatted_chars; valid (all turns in order).  Takes the segments as
    ``format_conversations`` leaves them: each conversation whole and in
    order within a partition.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, found = object(), None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        def closed() -> tuple:
            return (conversation, found["turns"], found["all"].hexdigest(), found["loss_chars"],
                    found["loss"].hexdigest(), found["chars"], found["valid"])

        for batch in batches:
            done = []
            for conv_id, text, loss, in_order in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "text", "loss", "in_order"))):
                if conv_id != conversation:
                    if found:
                        done.append(closed())
                    conversation = conv_id
                    found = {"turns": 0, "all": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(),
                             "chars": 0, "valid": True, "open": ""}
                found["chars"] += len(text)
                found["valid"] &= in_order
                if loss:
                    plain = template.unescaped(text)
                    found["loss_chars"] += len(plain)
                    found["loss"].update(plain.encode())
                found["open"] += text
                if turn := template.read_turn(found["open"]):
                    found["turns"] += 1
                    found["all"].update(f"{turn[0]}\n{turn[1]}\n".encode())
                    found["open"] = ""
            if done:
                yield rows(done)
        if found:
            yield rows([closed()])

    return segments.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint, valid boolean")
