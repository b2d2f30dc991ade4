"""Language identification with one Bloom filter whose slots hold a bit per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.llm.words import mix, slices

#: Documents of each language that the filter is fitted on, about; letters of an n-gram; slots read for each.
TRAINING_ROWS, LETTERS, HASHES = 3000, 4, 2
#: An n-gram belongs to a language if this share of its documents hold it, and it is at least so frequent against the language that has it most.
LEAST_SHARE, LEAST_RATIO = 0.01, 0.25
#: n-grams handled at a time, so that one very long text needs no more memory than others.
CHUNK = 1_000_000

UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray | None:
    """Hashes of the n-grams of a text in lower case; what is not a letter counts as a blank.

    An n-gram ends in a letter and holds no blank but at its start.  None if the text has no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0)
    if not codes.any():
        return None
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    n = len(codes) - LETTERS + 1
    if n < 1:
        return np.empty(0, np.uint64)
    inside, code = np.ones(n, bool), codes[:n].copy()
    for k in range(1, LETTERS):
        part = codes[k:n + k]
        code = code * np.uint64(0x110000) + part
        inside &= part > 0
    return mix(code[inside])


@dataclass
class LanguageFilter:
    """``slots``: one row of language bits per slot; an n-gram's languages are those set in all its slots."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self):
        share = np.unpackbits(self.slots, axis=1, bitorder="little").mean(axis=0)[:len(self.languages)]
        self.false_share = np.minimum(share ** HASHES, 0.99)

    @staticmethod
    def _places(codes: np.ndarray, n: int) -> list[np.ndarray]:
        return [((codes >> np.uint64(32 * k)) % np.uint64(n)).astype(np.int64) for k in range(HASHES)]

    @classmethod
    def build(cls, languages: list[str], codes: np.ndarray, language: np.ndarray) -> LanguageFilter:
        n = 1 << max(10, int(16 * len(codes)).bit_length())
        slots = np.zeros((n, -(-max(1, len(languages)) // 8)), np.uint8)
        for place in cls._places(codes, n):
            np.bitwise_or.at(slots, (place, language // 8), (1 << (language % 8)).astype(np.uint8))
        return cls(languages, slots)

    def _held(self, codes: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language holds, false positives included."""
        held = np.zeros(len(self.languages))
        for start in range(0, len(codes), CHUNK):
            places = self._places(codes[start:start + CHUNK], len(self.slots))
            bits = np.bitwise_and.reduce([self.slots[p] for p in places])
            held += np.unpackbits(bits, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)[:len(held)]
        return held

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that holds most n-grams, less those expected by chance, and its share of all votes."""
        codes = ngrams(text)
        if codes is None or not self.languages:
            return UNKNOWN, 0.0
        share = self._held(codes) / max(len(codes), 1)
        share = np.clip((share - self.false_share) / (1 - self.false_share), 0, 1) + 1e-9
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())

    def knows(self, text: str | None) -> bool:
        """Whether a text has a letter and may be in a learned language.

        It is in none if no language holds more of its different n-grams than
        false positives explain (their mean and three standard deviations).
        A text without an n-gram, as one letter is, can't be judged and counts
        as known, as do all texts with a letter for a filter without n-grams.
        """
        codes = ngrams(text)
        if codes is None:
            return False
        codes = np.unique(codes)
        if not len(codes) or not self.slots.any():
            return True
        chance = len(codes) * self.false_share
        return bool((self._held(codes) > chance + 3 * np.sqrt(chance)).any())


def fit_languages(docs: DataFrame) -> LanguageFilter:
    """Learn which n-grams the languages of the ``lang`` column use, from whole texts.

    Takes about ``TRAINING_ROWS`` documents of each language by the hash of
    their ids.  Executors count the documents with each n-gram; the driver
    gets only those that enough documents of a language hold.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((1, 1), np.uint8))
    span = 1_000_000
    most = F.create_map(*[F.lit(x) for name in languages for x in (name, int(span * min(1, TRAINING_ROWS / sizes[name])))])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(span)) < most[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, texts = np.array(batch["lang"].to_pylist()), batch["text"]
            for name in np.unique(names):
                found = [np.empty(0, np.uint64)]
                for text in texts.filter(pa.array(names == name)).to_pylist():
                    codes = ngrams(text)
                    found.append(np.unique(codes) if codes is not None else codes)
                codes, n = np.unique(np.concatenate([x for x in found if x is not None]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n)],
                                                 ["lang", "code", "n"])

    counts = sample.select("lang", "text").mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    used = F.create_map(*[F.lit(x) for name in languages for x in (name, float(min(sizes[name], TRAINING_ROWS)))])
    shares = counts.withColumn("share", F.col("n") / used[F.col("lang")]).where(F.col("share") >= LEAST_SHARE)
    found = shares.groupBy("code").agg(F.collect_list(F.struct("lang", "share")).alias("held"), F.max("share").alias("top")).select(
        "code", F.explode(F.filter("held", lambda h: h["share"] >= LEAST_RATIO * F.col("top"))["lang"]).alias("lang")).toArrow()
    number = {name: k for k, name in enumerate(languages)}
    return LanguageFilter.build(languages, found["code"].to_numpy().view(np.uint64), np.array([number[x] for x in found["lang"].to_pylist()], np.int64))


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) for each whole text.

    A text that is null or has no letter gets ``und`` and 0.  Columns of
    ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("lang_pred", "string").add("lang_score", "double"))


def in_known_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The rows of ``docs`` whose text :meth:`LanguageFilter.knows`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([model.knows(text.as_py()) for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
