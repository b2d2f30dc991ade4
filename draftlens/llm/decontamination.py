"""Find benchmark passages in documents with suffix arrays.

Each batch of ``SHARD_ROWS`` documents is a shard: its words become numbers of the
benchmark's vocabulary and its suffixes are sorted by as many words as a window
has.  Every window of that fixed width of every benchmark item is then looked up
by binary search.  Matches are not extended beyond the window: a passage is the
union of the windows found, which may come from different items.  Suffixes that
leave the vocabulary before the shortest window ends cannot match and are not
sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.words import as_bytes, slices
from draftlens.session import materialize

#: Words are digits, letters and everything beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
#: Characters of benchmark text whose windows are held at a time (about 90 bytes each), and documents of a shard.
PART_CHARS, SHARD_ROWS = 4_000_000, 2000

SPANS = "array<struct<start: long, length: long>>"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class Windows:
    """The distinct windows of benchmark items, as rows of word numbers padded with 0."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        holders: dict[tuple, set] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of((text or "").encode())]
            for k in range(max(1, len(words) - width + 1) if words else 0):
                holders.setdefault(tuple(words[k:k + width]), set()).add(item)
        self.items = [sorted(i for i in names if i is not None) for names in holders.values()]
        self.lengths = np.array([len(w) for w in holders], np.int64)
        self.rows = np.array([w + (0,) * (width - len(w)) for w in holders], np.int32).reshape(-1, width)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, window) of each occurrence in an array of word numbers; 0 is in no window."""
        if not len(self.rows) or not len(text):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        width = self.rows.shape[1]
        unknown = np.append(np.flatnonzero(text == 0), len(text))
        known = unknown[np.searchsorted(unknown, np.arange(len(text)))] - np.arange(len(text))
        suffixes = np.flatnonzero(known >= self.lengths.min())
        text = np.append(text, np.zeros(width, text.dtype))
        suffixes = suffixes[np.lexsort([text[suffixes + k] for k in range(width - 1, -1, -1)])]
        low, high = np.zeros(len(self.rows), np.int64), np.full(len(self.rows), len(suffixes))
        for depth in range(width):
            live = np.flatnonzero((self.lengths > depth) & (low < high))
            word = self.rows[live, depth]
            first = _bisect(text, suffixes + depth, low[live], high[live], word)
            high[live] = _bisect(text, suffixes + depth, first, high[live], word + 1)
            low[live] = first
        n = high - low
        window = np.repeat(np.arange(len(n)), n)
        return suffixes[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[window]], window


def _bisect(text: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each range of a suffix array, the first place whose word is not below ``word``."""
    low, high = low.copy(), high.copy()
    while (go := np.flatnonzero(low < high)).size:
        middle = (low[go] + high[go]) // 2
        below = text[at[middle]] < word[go]
        low[go[below]] = middle[below] + 1
        high[go[~below]] = middle[~below]
    return low


def _look_up(texts: list[bytes | None], windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of the texts; text, first word and window of each occurrence, by text."""
    numbers = []
    for text in texts:
        words = words_of(text)
        numbers.append(np.fromiter(map(windows.vocabulary.get, words, repeat(0)), np.int32, len(words)))
        numbers.append(np.zeros(1, np.int32))
    sizes = np.array([len(x) for x in numbers[::2]], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    place, window = windows.occurrences(np.concatenate(numbers) if numbers else np.empty(0, np.int32))
    text = np.searchsorted(starts, place, "right") - 1
    order = np.argsort(text, kind="stable")
    text, place, window = text[order], place[order], window[order]
    return sizes, text, place - starts[text], window


def _scan(docs: DataFrame, windows: Windows, keep_text: bool) -> DataFrame:
    """Add the spans and items that ``windows`` find to those found before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SHARD_ROWS):
            sizes, doc, place, window = _look_up(as_bytes(batch["text"]), windows)
            spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
            for k in np.unique(doc):
                here = slice(*np.searchsorted(doc, [k, k + 1]))
                edges = np.zeros(sizes[k] + 1, np.int64)
                np.add.at(edges, place[here], 1)
                np.add.at(edges, place[here] + windows.lengths[window[here]], -1)
                for old in spans[k]:
                    edges[old["start"]] += 1
                    edges[old["start"] + old["length"]] -= 1
                hit = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8)))
                spans[k] = [{"start": int(a), "length": int(b - a)} for a, b in zip(hit[::2], hit[1::2])]
                items[k] = sorted({*items[k], *(i for w in np.unique(window[here]) for i in windows.items[w])})
            text = batch["text"] if keep_text else pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], text, pa.array(sizes), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "spans", "items"])

    return docs.select("doc_id", "text", "spans", "items").mapInArrow(
        run, f"doc_id long, text string, n_words long, spans {SPANS}, items array<string>")


def _parts(benchmark: DataFrame, width: int) -> Iterator[tuple[Windows, bool]]:
    """The windows of the benchmark, in parts of about ``PART_CHARS`` characters, and whether more follow."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / PART_CHARS))
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select(F.col("item_id").cast("string"), "text")
        yield Windows([tuple(r) for r in rows.collect()], width), part + 1 < parts


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where documents repeat ``width`` consecutive words of a benchmark item verbatim.

    An item of fewer words, but not none, must occur as a whole.  Returns one
    row per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (start and
    length, in words, of each longest passage covered by matches, in order)
    and ``items`` (the item_ids found, as sorted strings).  Null and empty
    texts have no words.  An item without item_id marks words but is not
    named.  Other columns are ignored.  The benchmark is looked up in parts of
    about ``PART_CHARS`` characters, so its size is not limited by the memory of a task or of the driver.
    """
    found = docs.select(F.col("doc_id").cast("long"), "text",
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for windows, more in _parts(benchmark, width):
        found = _scan(found, windows, more)
        if more:
            found = materialize(found, "benchmark-passages")
    return found.drop("text")


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text repeats no window of the benchmark, with all their columns."""

    def without(windows: Windows):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, SHARD_ROWS):
                clean = np.ones(len(batch), bool)
                clean[_look_up(as_bytes(batch["text"]), windows)[1]] = False
                yield batch.filter(pa.array(clean))

        return run

    for windows, _ in _parts(benchmark, width):
        docs = docs.mapInArrow(without(windows), docs.schema)
    return docs
