"""Format conversations for training within a token budget.

A conversation becomes one or more windows. Running sums of the turns' tokens choose
where a window ends, always between turns. Every window repeats the system turn and as
many of the latest turns as the history budget allows; what is repeated is masked, so
that each assistant text counts for the loss exactly once.

Turns are marked with control strings. Where a text holds such a string itself, a
backslash after its ``<`` keeps it from being read as one; reading removes it again.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.session import ensure_package_on_executors

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
WINDOWS = ("conv_id string, window long, text string, n_turns int, n_repeated int, n_tokens long, "
           "loss array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted window."""
    turns = (turn.split(BODY, 1) for turn in text.split(START)[1:])
    return [(unescape(role), unescape(body.removesuffix(END))) for role, body in turns]


@dataclass
class _Conversation:
    """The turns that the next window may still need, with the running sum of tokens
    before each; the first ``new`` of them were in a window before."""

    budget: int
    history: int
    system: tuple[str, str, int] | None = None
    longest: int = 0  # what a window may hold
    turns: list[tuple[str, str]] = field(default_factory=list)
    sums: list[int] = field(default_factory=lambda: [0])
    new: int = 0
    windows: int = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        """Add a turn; yields the window that it no longer fits in."""
        extra = self.system[2] if self.system else 0
        if not self.windows and not self.turns:
            self.longest = max(self.budget, 2 * tokens) if role == "system" else self.budget
        alone = not self.windows and len(self.turns) == 1 and self.turns[0][0] == "system"
        if len(self.turns) > self.new and not alone and extra + self.sums[-1] - self.sums[0] + tokens > self.longest:
            yield self.window()
            if self.windows == 1 and self.system is None and self.turns[0][0] == "system":
                self.system = (*self.turns[0], self.sums[1] - self.sums[0])
                extra = self.system[2]
                self._forget(1)
            room = min(self.history, self.longest - extra - tokens)
            self._forget(bisect_left(self.sums, self.sums[-1] - room) if room > 0 else len(self.turns))
            self.new = len(self.turns)
        self.turns.append((role, text))
        self.sums.append(self.sums[-1] + tokens)

    def _forget(self, n: int) -> None:
        del self.turns[:n], self.sums[:n]

    def window(self) -> tuple:
        parts, loss, at = [], [], 0
        repeated = [self.system[:2]] if self.system else []
        for k, (role, text) in enumerate(repeated + self.turns):
            head, body = f"{START}{escape(role)}{BODY}", escape(text)
            if role == "assistant" and k >= len(repeated) + self.new:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, END]
            at += len(head) + len(body) + len(END)
        tokens = self.sums[-1] - self.sums[0] + (self.system[2] if self.system else 0)
        self.windows += 1
        return (self.windows - 1, "".join(parts), len(repeated) + len(self.turns), len(repeated) + self.new, tokens, loss)


def format_chats(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None) -> DataFrame:
    """Windows of the conversations ``(conv_id, turn, role, text)``: ``conv_id``, ``window``
    (from 0), ``text``, ``n_turns``, ``n_repeated`` (its first turns, masked), ``n_tokens`` and
    ``loss``, the spans of the text (in code points) that count for the loss.

    ``tokens`` counts a turn's tokens; by default its words and symbols. A turn over the
    budget gets a window of its own and stays whole. A first system turn over half the budget
    leaves other turns as many tokens as it has itself: such windows are longer than the budget,
    but repeating the system turn never more than doubles what the turns take. Turns come in the order of ``turn``
    (null first), then role and text; repeated rows are turns of their own. Null texts and
    roles are empty; rows without ``conv_id`` are one conversation.

    Rows are sorted by conversation and read as a stream, so a task holds the turns of one
    window, however long a conversation is.
    """
    ensure_package_on_executors(turns.sparkSession)
    count = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) if tokens is None else tokens
    rows = (turns.withColumns({"text": F.coalesce("text", F.lit("")), "role": F.coalesce("role", F.lit(""))})
            .select("conv_id", "turn", "role", "text", count.cast("long").alias("tokens"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        current, talk, out, size = None, None, [], 0

        def packed() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 7
            types = [schema.field("conv_id").type, pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64(),
                     pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["conv_id", "window", "text", "n_turns", "n_repeated", "n_tokens", "loss"])

        for batch in batches:
            schema = batch.schema
            for conv, role, text, tokens in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))):
                if talk is None or conv != current:
                    if talk:
                        out.append((current, *talk.window()))
                    current, talk = conv, _Conversation(budget, history)
                out += [(conv, *w) for w in talk.add(role, text, tokens)]
                size += len(text)
                if size > 1 << 20:
                    yield packed()
                    out, size = [], 0
        if talk:
            out.append((current, *talk.window()))
            yield packed()

    return rows.mapInArrow(run, WINDOWS.replace("conv_id string", f"conv_id {kind}"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read from their texts: ``conv_id``,
    ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed of every turn),
    ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask, unescaped) and
    ``formatted_chars``. Repeated turns count once. Equal digests before and after a change
    of budget or template show that nothing was lost."""
    ensure_package_on_executors(windows.sparkSession)
    rows = (windows.select("conv_id", "window", "text", "n_repeated", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "window"))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, counts, kind = None, None, None, [0, 0, 0], None

        def row() -> pa.RecordBatch:
            values = (current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                values, (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))], names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, _, text, repeated, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if turns is None or conv != current:
                    if turns:
                        yield row()
                    current, turns, loss, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                    counts[0] += 1
                for span in spans:
                    said = unescape(text[span["start"]:span["end"]])
                    loss.update(said.encode("utf-8", "replace"))
                    counts[1] += len(said)
                counts[2] += len(text)
        if turns:
            yield row()

    return rows.mapInArrow(run, f"conv_id {windows.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long")
