"""Best-fit packing of token sequences, planned on the histogram of lengths.

The plan places counts of equal lengths, not documents, so it has at most one
entry per length whatever the size of the corpus.  Pieces then take the planned
slots by their rank within their length.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.llm.words import slices
from draftlens.session import materialize

#: Rows that one task ranks.
RANK_ROWS = 1_000_000
#: White space in a row that the faster encoder's regular expression cannot take in; it fails at about 1,000,000.
LONG_BLANKS = re.compile(r"\s{100000}")


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for
    themselves, the others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(1)
def byte_pair_encoder(path: str):
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file, in tiktoken's faster encoder.

    Both give the same ids.  Strings of special tokens in a text become the
    special ids, as ``tokenizers`` does by default.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = _byte_of()
    ranks = {bytes(byte_of[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(1)
def _plain_encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids that the tokenizer file at ``path`` gives a text of any length and content."""
    if len(text) >= 100_000 and LONG_BLANKS.search(text):
        return _plain_encoder(path).encode(text, add_special_tokens=False).ids
    return byte_pair_encoder(path).encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each whole text and ``end_id``, cut where they exceed ``length``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  All
    pieces of a document but the first have the full length.  Null texts are
    empty and give one piece, of ``end_id``.  Rows without doc_id are packed
    like others.  ``tokenizer`` is a file that every executor has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            docs, pieces, starts, lengths, ids = [], [], [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                tokens = np.array([*token_ids(text or "", tokenizer), end_id], "<u4")
                cuts = [0, *range(len(tokens) % length or length, len(tokens) + 1, length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    docs.append(doc), pieces.append(k), starts.append(a), lengths.append(b - a), ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns (length, first rank, count, first sequence, offset): pieces of this
    length with the ranks from the first on lie in consecutive sequences, all
    at one offset.  Sequences with the same free space are filled together.
    """
    free: dict[int, list[tuple[int, int]]] = {capacity: []}  # free space: (first sequence, count)
    spaces: list[int] = []
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, n = free[space].pop()
                if not free[space]:
                    spaces.pop(at)
            else:
                space, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            used = min(n, left)
            if used < n:
                _release(free, spaces, space, first + used, n - used)
            slots.append((length, rank, used, first, capacity - space))
            _release(free, spaces, space - length, first, used)
            rank, left = rank + used, left - used
    return slots


def _release(free: dict, spaces: list[int], space: int, first: int, n: int) -> None:
    if space:
        if not free.get(space):
            free[space] = []
            insort(spaces, space)
        free[space].append((first, n))


def _ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """Number the pieces of each length from 0, with no task that holds a whole length."""
    shares = max(1, -(-rows // RANK_ROWS))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "start")
    return (dealt.withColumn("nth", F.row_number().over(own) - 1).join(shifts, ["length", "share"])
            .withColumn("rank", F.col("nth") + F.col("shift")).drop("nth", "shift", "share"))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces of ``length`` 1 to ``capacity`` in as few sequences as best-fit decreasing finds.

    Returns all columns of ``pieces`` with ``sequence_id`` and ``offset``;
    sequences are filled without gaps from offset 0.  ``pieces`` is read
    twice, so it should be a written table.  Its ``doc_id`` and ``piece`` may
    repeat or be null.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(slots[:, 0], np.arange(capacity + 2))  # the slots of each length
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            low, high = starts[length], starts[length + 1]
            while (go := high - low > 1).any():  # the last slot that does not start after the rank
                middle = (low + high) // 2
                fits = slots[middle, 1] <= rank
                low, high = np.where(go & fits, middle, low), np.where(go & ~fits, middle, high)
            sequence = slots[low, 3] + rank - slots[low, 1]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(sequence), pa.array(slots[low, 4])], [*columns, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    return _ranked(pieces, sum(counts.values())).mapInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise, cut and pack ``docs``; returns the columns of :func:`token_pieces` and :func:`pack`.

    Only lengths are ranked and placed; the token ids move once, to their places.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id).withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    places = pack(pieces.select("_row", "doc_id", "piece", "start", "length"), capacity).select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row")
