"""Chat conversations as training text with a loss mask.

A template states how a turn is written and which role may follow which.  Turns
are read in order by a finite-state machine that checks the order and emits
text segments, each with a flag that says whether a model learns from it: only
the texts of the learned roles, never the marks around them.

Strings that mark turns are escaped inside texts, so no text can end its own
turn or begin another one, and reading back gives exactly what was written.

Conversations stream through a task one turn at a time; their length needs no
memory.

Edge cases: null roles and texts are empty; turns with equal numbers follow in
order of role and text, null numbers come first, and repeated rows are turns of
their own; rows without conversation id form one conversation; a conversation
that breaks the order of roles is written out all the same and marked invalid;
other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, escaped, ordered and learned from."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    # The escape of each string that marks turns; the backslash comes first.
    escapes: tuple[tuple[str, str], ...] = (("\\", "\\\\"), ("###", "\\h"), ("</turn>", "\\e"))
    role_escape: tuple[str, str] = (":", "\\c")

    def escape(self, text: str) -> str:
        for plain, escaped in self.escapes:
            text = text.replace(plain, escaped)
        return text

    def unescape(self, text: str) -> str:
        plain = {escaped: plain for plain, escaped in (*self.escapes, self.role_escape)}
        return re.sub(r"\\.", lambda found: plain[found[0]], text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as (text, learned) segments."""
        head = self.opening + self.escape(role).replace(*self.role_escape) + self.after_role
        return [(head, False), (self.escape(text), role in self.learned), (self.closing, False)]

    def read_turns(self, segments: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, str, str]]:
        """(role, text, learned text) of each turn in a stream of segments."""
        written, masked = "", ""
        for text, learned in segments:
            written += text
            masked += text if learned else ""
            if written.endswith(self.closing):
                role, body = written[len(self.opening):-len(self.closing)].split(self.after_role, 1)
                yield self.unescape(role), self.unescape(body), self.unescape(masked)
                written, masked = "", ""


SEGMENTS = "turn int, segment int, text string, learned boolean, valid boolean"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, batch.num_rows, 256):
            yield from batch.slice(part, 256).to_pylist()


def format_turns(turns: Iterable[dict], template: ChatTemplate) -> Iterator[dict]:
    """Segments of turns (conv, role, text) that come in order.

    ``valid`` tells whether the conversation obeys the order of roles up to the
    segment; the closing segment of its last turn also asks for a final role.
    """
    for conv, rows in groupby(turns, key=lambda row: row["conv"]):
        state, valid, number = START, True, -1
        row = next(rows)
        while row is not None:
            following = next(rows, None)
            role, number = row["role"] or "", number + 1
            valid = valid and role in template.follows.get(state, ())
            state = role
            for place, (text, learned) in enumerate(template.segments(role, row["text"] or "")):
                done = following is None and place == 2
                yield {"conv": conv, "turn": number, "segment": place, "text": text, "learned": learned,
                       "valid": valid and (not done or role in template.final)}
            row = following


def _in_order(conversations: DataFrame, conv_col: str) -> tuple[DataFrame, str]:
    turns = (conversations.select(F.col(conv_col).alias("conv"), "turn", "role", "text")
             .repartition("conv").sortWithinPartitions("conv", "turn", "role", "text"))
    return turns, turns.schema["conv"].dataType.simpleString()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate(),
                         conv_col: str = "conv_id") -> DataFrame:
    """(conv_col, turn, segment, text, learned, valid): the formatted segments."""
    turns, kind = _in_order(conversations, conv_col)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv"), ("turn", pa.int32()), ("segment", pa.int32()),
                                ("text", pa.string()), ("learned", pa.bool_()), ("valid", pa.bool_())])
            yield from _batches(format_turns(_rows(_chained(first, batches)), template), schema)

    return turns.mapInArrow(write, f"conv {kind}, {SEGMENTS}").withColumnRenamed("conv", conv_col)


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate(),
                         conv_col: str = "conv_id") -> DataFrame:
    """Formats every conversation and reads it back from the output.

    Returns (conv_col, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, valid).  The first digest covers role, line feed, text and
    line feed of each turn, the second the learned text alone.
    """
    turns, kind = _in_order(conversations, conv_col)

    def read_back(rows: Iterator[dict]) -> Iterator[dict]:
        for conv, segments in groupby(format_turns(rows, template), key=lambda row: row["conv"]):
            seen = {"formatted_chars": 0, "valid": True}

            def written() -> Iterator[tuple[str, bool]]:
                for row in segments:
                    seen["formatted_chars"] += len(row["text"])
                    seen["valid"] = row["valid"]
                    yield row["text"], row["learned"]

            n_turns, loss_chars, whole, loss = 0, 0, hashlib.sha256(), hashlib.sha256()
            for role, text, learned in template.read_turns(written()):
                n_turns, loss_chars = n_turns + 1, loss_chars + len(learned)
                whole.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
            yield {"conv": conv, "n_turns": n_turns, "turns_sha256": whole.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": loss.hexdigest(), **seen}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                ("formatted_chars", pa.int64()), ("valid", pa.bool_())])
            yield from _batches(read_back(_rows(_chained(first, batches))), schema)

    return turns.mapInArrow(digest, f"conv {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                    "loss_sha256 string, formatted_chars bigint, valid boolean"
                            ).withColumnRenamed("conv", conv_col)
