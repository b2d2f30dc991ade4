"""Chat turns as training text that a parser turns back into the same turns.

A turn is ``<|im_start|>role``, a line feed, its text and ``<|im_end|>`` with a
line feed.  Each turn is parsed again after it is written.  Where the result
differs, because the text holds control strings or looks escaped, the text is
escaped: a backslash goes between each ``<``, with the backslashes after it,
and ``|``.  Reading takes one away, so no text can forge a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = re.compile(r"<\|im_(?:start|end)\|>")
#: Characters after which a very long conversation goes on in a new row.
PART_CHARS = 4_000_000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_in(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _role_out(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn; start and end are those of its text as written.

    Raises ValueError where the text does not follow the grammar.
    """
    turns, at, controls = [], 0, CONTROL.finditer(text)
    for start in controls:
        end = next(controls, None)
        if start.start() != at or start[0] != START or not end or end[0] != END or text[end.end():end.end() + 1] != "\n":
            raise ValueError(f"no turn at character {at}")
        role, feed, said = text[start.end():end.start()].partition("\n")
        if not feed:
            raise ValueError(f"no role at character {at}")
        turns.append((_role_out(role), unescape(said), end.start() - len(said), end.start()))
        at = end.end() + 1
    if at != len(text):
        raise ValueError(f"no turn at character {at}")
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its text starts and ends in it."""
    for content in (text, escape(text)):
        head = f"{START}{_role_in(role)}\n"
        written = f"{head}{content}{END}\n"
        try:
            back = [turn[:2] for turn in parse(written)]
        except ValueError:
            continue
        if back == [(role, text)]:
            return written, len(head), len(head) + len(content)
    raise ValueError("a turn cannot be written so that it reads the same")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Write conversations (rows of conv_id, turn, role, text) as training text.

    Returns ``conv_id``, ``part`` (from 0), ``text`` and ``loss``, the (start,
    end) of each text of role ``learn`` in it.  A conversation is one row
    unless it is longer than ``PART_CHARS``; then it goes on in further rows,
    which lie in order in the same partition, and no task holds all of it.
    Turns are sorted by ``turn``, then role and text, so repeated rows are
    repeated turns.  Null roles and texts are empty, and rows without conv_id
    are one conversation.  Other columns are ignored.
    """
    loss_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    schema = pa.schema({"conv_id": pa.int64(), "part": pa.int64(), "text": pa.string(), "loss": loss_type})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, pieces, loss, size, rows, waiting = (), 0, [], [], 0, [], 0
        for batch in batches:
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if now != (conv,) or size > PART_CHARS:
                    if pieces:
                        rows.append({"conv_id": now[0], "part": part, "text": "".join(pieces), "loss": loss})
                        waiting += size
                    part = part + 1 if now == (conv,) else 0
                    now, pieces, loss, size = (conv,), [], [], 0
                if waiting > PART_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, waiting = [], 0
                written, start, end = render(role or "", text or "")
                if role == learn:
                    loss.append({"start": size + start, "end": size + end})
                pieces.append(written)
                size += len(written)
        if pieces:
            rows.append({"conv_id": now[0], "part": part, "text": "".join(pieces), "loss": loss})
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, part long, text string, loss array<struct<start: long, end: long>>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them.

    Expects the rows of :func:`format_conversations`, with the parts of a
    conversation in order in one partition.  Returns per conversation:
    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line
    feed per turn), ``loss_chars`` and ``loss_sha256`` (what the loss spans
    hold, unescaped) and ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> list:
            return [conv, n, turns.hexdigest(), loss_chars, learnt.hexdigest(), chars]

        rows, n = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("conv_id", "part", "text", "loss"))):
                this, part, text, loss = (x.as_py() for x in row)
                if part == 0:
                    if n:
                        rows.append(done())
                    conv, n, turns, loss_chars, learnt, chars = this, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                for role, said, _, _ in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n += 1
                for span in loss:
                    said = unescape(text[span["start"]:span["end"]])
                    learnt.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)
            rows = []
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(done(), kinds)], names)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
