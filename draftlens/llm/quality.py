"""Document quality from boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.functions.boosting import BoostedTrees, fit_boosted_trees
from draftlens.llm.words import as_bytes, slices

#: Documents with a label that the trees are fitted on: those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000

#: Groups of byte values whose shares describe a text: upper and lower case, digits, white space, sentence marks, beyond ASCII.
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b"\n", b".", b",", b"!?", b"'\"-:;()",
               bytes(range(128, 256))]
_GROUP_OF = np.full(256, len(BYTE_GROUPS))
for _number, _group in enumerate(BYTE_GROUPS):
    _GROUP_OF[list(_group)] = _number


def text_statistics(text: bytes | None) -> list[float]:
    """Sizes, shares of character groups, and how often words and lines repeat; an empty text has zeros."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    size, n = max(len(text), 1), max(len(words), 1)
    shares = np.bincount(_GROUP_OF, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(BYTE_GROUPS) + 1) / size
    different = set(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    return [np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(lines)), *shares, lengths.mean(), lengths.std(), lengths.max(),
            len(different) / n, np.log1p(len(different)) / np.log1p(n), sum(map(len, different)) / size,
            len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1), sum(w[:1].isupper() for w in words) / n,
            sum(w.isalpha() for w in words) / n]


def _statistics(texts: list[bytes | None]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], float)


def fit_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Fit on at most ``TRAINING_ROWS`` documents that have a ``quality`` label of 0 or 1.

    Labels of other documents don't count towards that number.  Texts never
    reach the driver, only their statistics.  Without labelled rows every
    document scores 0.5.
    """
    ids = docs.select(F.col("doc_id").cast("long"))
    marks = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("quality").alias("quality")).join(ids, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(list(_statistics(as_bytes(batch["text"]))), pa.list_(pa.float64()))],
                                             ["quality", "statistics"])

    # at most TRAINING_ROWS pairs of numbers are broadcast
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(marks), "doc_id").select("quality", "text")
            .mapInArrow(run, "quality int, statistics array<double>").toArrow())
    table = np.array(rows["statistics"].to_pylist(), float).reshape(len(rows), len(text_statistics(b"")))
    target = rows["quality"].to_numpy()
    order = np.lexsort([*table.T, target])  # the fit does not depend on the order in which rows arrive
    return fit_boosted_trees(table[order], target[order], 2, rounds=120)


def score_quality(docs: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from 0 to 1: how likely label 1 is for the whole text.

    Null texts score like empty ones.  A column of ``docs`` with the name of
    the score is replaced.
    """
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.probabilities(_statistics(as_bytes(batch[text])))[:, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("quality_score", "double"))


def held_out(share: int, remainder: int, key: str = "doc_id") -> Column:
    """Whether the CRC-32 of the key as text leaves ``remainder`` when divided by ``share``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % share == remainder, F.lit(False))
