"""Formatting conversations into training windows of a bounded number of tokens.

A conversation longer than the token budget becomes several windows. Running sums
of the turns' tokens choose where a window ends, always between turns. Every
later window starts with the system turn and as much recent history as a part of
the budget allows. Those repeated turns carry no loss, so each assistant turn is
learnt exactly once.

A turn reads ``<s>[INST] role [/INST] text </s>`` and a line feed. Control strings
inside a role or text get a backslash after their first character, and one more if
they have some there already, so they can't be taken for markup and come back
unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlharbor.llm.packing import Encoder

CONTROL = re.compile(r"<\\*/?s>|\[\\*/?INST\]")
TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\] (.*?) </s>\n", re.S)
LEARNT_ROLE = "assistant"
FIXED_ROLE = "system"
BUDGET = 2048
HISTORY_SHARE = 0.25
FLUSH_CHARS = 1 << 20
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
WINDOWS = ("conv_id long, window long, text string, tokens long, n_repeated int, "
           "loss_spans array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


class Turn(NamedTuple):
    """A formatted turn; ``learnt`` is where its text lies if it carries loss."""

    text: str
    tokens: int
    fixed: bool
    learnt: tuple[int, int] | None


def format_turn(role: str, text: str, encoder) -> Turn:
    head, body = f"<s>[INST] {escape(role)} [/INST] ", escape(text)
    whole = f"{head}{body} </s>\n"
    span = (len(head), len(head) + len(body)) if role == LEARNT_ROLE else None
    return Turn(whole, len(encoder.encode(whole)), role == FIXED_ROLE, span)


class Window:
    """A window under construction: repeated turns first, then new ones."""

    def __init__(self, conv: int | None, number: int, repeated: list[Turn]):
        self.conv, self.number, self.repeated = conv, number, repeated
        self.new: list[Turn] = []
        self.tokens = sum(t.tokens for t in repeated)

    def add(self, turn: Turn) -> None:
        self.new.append(turn)
        self.tokens += turn.tokens

    def row(self) -> tuple:
        at = sum(len(t.text) for t in self.repeated)
        spans = []
        for t in self.new:
            if t.learnt:
                spans.append({"start": at + t.learnt[0], "end": at + t.learnt[1]})
            at += len(t.text)
        return (self.conv, self.number, "".join(t.text for t in [*self.repeated, *self.new]),
                self.tokens, len(self.repeated), spans)

    def following(self, budget: int, turn: Turn) -> Window:
        """The next window, which must hold ``turn``, with what history fits."""
        turns = [*self.repeated, *self.new]
        fixed = turns[:1] if turns[0].fixed else []
        room = min(HISTORY_SHARE * budget, budget - turn.tokens - sum(t.tokens for t in fixed))
        recent: list[Turn] = []
        for t in reversed(turns[len(fixed):]):
            room -= t.tokens
            if room < 0:
                break
            recent.insert(0, t)
        return Window(self.conv, self.number + 1, fixed + recent)


def format_conversations(turns: DataFrame, tokenizer_dir: str, budget: int = BUDGET) -> DataFrame:
    """Training windows of all conversations, from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    ``loss_spans`` are the places in ``text``, in characters, that carry loss;
    the first ``n_repeated`` turns stand in an earlier window too. No turn is cut:
    one that alone exceeds the budget gets a window of its own, with the system
    turn, and ``tokens`` tells.

    Turns go by number, then role and text; repeated rows are turns of their own.
    NULL roles and texts count as empty, and turns with a NULL ``conv_id`` form one
    conversation. A conversation is read as a stream, so its length isn't bound by memory.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), "turn",
                            F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "role", "text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, window, rows, held = Encoder(tokenizer_dir), None, [], 0
        for b in batches:
            for conv, role, text in zip(*(c.to_pylist() for c in b.columns)):
                turn = format_turn(role, text, encoder)
                if window is None or window.conv != conv:
                    done, window = window, Window(conv, 0, [])
                elif window.new and window.tokens + turn.tokens > budget:
                    done, window = window, window.following(budget, turn)
                else:
                    done = None
                window.add(turn)
                if done:
                    rows.append(done.row())
                    held += len(rows[-1][2])
                if held > FLUSH_CHARS:
                    yield window_batch(rows)
                    rows, held = [], 0
        if window:
            yield window_batch([*rows, window.row()])

    return ordered.mapInArrow(build, WINDOWS)


def window_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), SPANS]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["conv_id", "window", "text", "tokens", "n_repeated",
                                       "loss_spans"])


def read_back(windows: DataFrame) -> DataFrame:
    """Recover every conversation from its windows and digest it.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn, and
    ``loss_sha256`` all text that carries loss, both as they were before formatting.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").select(
        "conv_id", "window", "text", "n_repeated", "loss_spans")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None

        def result(s: list) -> tuple:
            return s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]

        for b in batches:
            rows = []
            for conv, number, text, repeated, spans in zip(*(c.to_pylist() for c in b.columns)):
                if number == 0:
                    if state:
                        rows.append(result(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in TURN.findall(text)[repeated:]:
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for span in spans:
                    learnt = unescape(text[span["start"]:span["end"]])
                    state[3] += len(learnt)
                    state[4].update(learnt.encode())
                state[5] += len(text)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(names, result(state)))])

    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, "
                              "loss_chars long, loss_sha256 string, formatted_chars long")
