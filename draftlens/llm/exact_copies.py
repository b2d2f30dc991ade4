"""Exact duplicates by counting quotient filters, with repeated fingerprints verified on all bytes.

1. Every text without its white space gets a 64-bit fingerprint.
2. Each partition builds counting quotient filters of its fingerprints: the
   leading bits are the quotient, and a quotient holds its sorted remainders
   with their counts.  Filters merge without loss, quotient by quotient.
3. Only texts whose fingerprint counts more than once are looked at again.
   They are grouped by their bytes, so equal fingerprints of different texts
   do no harm, and copies are reduced before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.joins import join_groups, pick_rows
from draftlens.session import materialize

#: White space that does not count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"
#: Fingerprints of one filter, and of one quotient after all filters are merged.
FILTER_SIZE, QUOTIENT_SIZE = 1_000_000, 100_000


def squeezed(text: Column) -> Column:
    """The text without white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def _merged(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct remainders and the sums of their counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1])) if len(remainders) else np.empty(0, np.int64)
    return remainders[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def quotient_filters(fingerprints: DataFrame, bits: int) -> DataFrame:
    """(quotient, remainders, counts) rows: the counting quotient filters of all partitions.

    ``fingerprints`` has one long column; its leading ``bits`` bits are the quotient.
    """
    low = 64 - bits

    def rows(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        quotients = values >> np.uint64(low) if bits else np.zeros_like(values)
        remainders = (values & np.uint64((1 << low) - 1)).view(np.int64)
        found, starts = np.unique(quotients, return_index=True)
        offsets = pa.array(np.append(starts, len(values)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
             pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["quotient", "remainders", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            parts.append(batch[0].to_numpy().view(np.uint64))
            size += len(batch)
            if size >= FILTER_SIZE:
                yield rows(parts)
                parts, size = [], 0
        if size:
            yield rows(parts)

    return fingerprints.mapInArrow(run, "quotient long, remainders array<long>, counts array<long>")


def repeated_fingerprints(filters: DataFrame, bits: int) -> DataFrame:
    """Merge filters and return the fingerprints that count more than once."""
    def run(table: pa.Table) -> pa.Table:
        remainders, counts = _merged(*(table[c].combine_chunks().flatten().to_numpy() for c in ("remainders", "counts")))
        quotient = np.uint64(table["quotient"][0].as_py() << 64 - bits if bits else 0)
        return pa.table({"fingerprint": (remainders[counts > 1].view(np.uint64) | quotient).view(np.int64)})

    return filters.groupBy("quotient").applyInArrow(run, "fingerprint long")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space, and choose the one that stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (of the equal
    texts, the one with most characters, then the smallest doc_id),
    ``group_size``, ``kept`` (doc_id = keep_id) and ``text_sha256`` (of the
    text without white space).  Null counts as an empty text.  A row without
    doc_id stays only if its whole group has none; then all its rows do, so no
    text is lost.  Rows that repeat a doc_id and its text are marked alike.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
                        squeezed(F.col("text")).alias("body")).withColumn("fingerprint", F.xxhash64("body"))
    digest = F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")
    prints = materialize(texts.select("doc_id", "fingerprint", digest), "text-prints")
    total = prints.count()
    bits = max(0, total // QUOTIENT_SIZE).bit_length()
    repeated = materialize(repeated_fingerprints(quotient_filters(prints.select("fingerprint"), bits), bits), "repeated-prints")
    # Grouping by the text itself compares bytes; its length and ids are all that leaves.
    same = (pick_rows(texts, repeated, "fingerprint").groupBy("body", "chars")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).select(digest, "chars", "n", "first_id"))
    longest = F.struct(F.col("first_id").isNotNull(), "chars")
    groups = materialize(same.groupBy("text_sha256").agg(
        F.max_by("first_id", longest).alias("keep_id"), F.sum("n").alias("group_size")).where("group_size > 1"), "text-groups")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return join_groups(prints, groups, ["text_sha256"], "group_size", total, "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
