"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. One pass hashes each whole text's shingles once, takes the minimum of each
   of ``bands * rows`` bins and fills empty bins by optimal densification.
2. Documents that agree on all rows of a band share a bucket.  A bucket adds
   only a star of edges, around the member that shares most buckets, so edges
   grow with the documents and not with the square of a bucket.
3. Each edge is confirmed on both full sets.
4. A star can hide a link between two of its arms.  Where arms of one centre
   are still in different components, all of them are compared on full sets,
   in pairs of bounded blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from draftlens.llm.blocks import blocks_for, deal_blocks, smallest_reachable
from draftlens.llm.graph import connected_components
from draftlens.llm.joins import join_groups, pick_rows
from draftlens.llm.words import as_bytes, mix, shingle_set, slices, split_words
from draftlens.session import materialize

#: Rows of a band, and the chance accepted that a pair just at the threshold shares no bucket.
ROWS, MISS = 4, 1e-7
#: Documents and shingles of one block when the arms of a star are compared.
BLOCK_ROWS, BLOCK_SHINGLES = 1500, 1_000_000


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with a chance of at most ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** ROWS)))


class Signature:
    """One-permutation minima of a sorted shingle set, as one hash per band."""

    def __init__(self, bands: int):
        self.bands, bins = bands, bands * ROWS
        self.edges = np.array([(k << 64) // bins + (k > 0) for k in range(bins)], np.uint64)
        draws = np.arange(256 * bins, dtype=np.uint64).reshape(256, bins)
        self.donors = (mix(draws + np.uint64(1)) % np.uint64(bins)).astype(np.int64)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(shingles, self.edges)
        full = np.append(at[1:], len(shingles)) > at
        least = shingles[np.minimum(at, len(shingles) - 1)]
        empty, filled = np.flatnonzero(~full), least.copy()
        for donors in self.donors:
            if not len(empty):
                break
            donor = donors[empty]
            found = full[donor]
            filled[empty[found]] = least[donor[found]]
            empty = empty[~found]
        filled[empty] = shingles[0]
        code = np.arange(self.bands, dtype=np.uint64)
        for row in filled.reshape(self.bands, ROWS).T:
            code = mix(code + row)
        return code


def fingerprints(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands) per document; digests agree where the sets do."""
    bands = bands_for(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = Signature(bands)
        for batch in slices(batches):
            counts, digests, codes = [], [], []
            for text in as_bytes(batch["text"]):
                shingles = shingle_set(split_words(text), size)
                counts.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()))
                codes.append(signature(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(codes, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(split_words(t), size).view(np.int64) for t in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def star_edges(buckets: DataFrame) -> DataFrame:
    """Distinct (arm, centre) pairs from (bucket, doc_id) rows.

    The centre of a bucket is the member with the most company over all its
    buckets: in a family of edited copies that is the text they come from.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = buckets.join(sizes, "bucket")
    company = shared.groupBy("doc_id").agg(F.sum("size").alias("company"))
    centres = (shared.join(company, "doc_id").groupBy("bucket")
               .agg(F.max_by("doc_id", F.struct("company", -F.col("doc_id"))).alias("centre")))
    return (shared.join(centres, "bucket").where("doc_id != centre")
            .select(F.col("doc_id").alias("arm"), "centre").distinct())


def common_counts(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sizes of all pairwise intersections of ``n`` sets, given as (owner, value) entries.

    Values in few sets are counted pair by pair, the others by matrix products
    over slices of values.
    """
    few, width = 16, 2048
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    common = np.zeros((n, n), np.float32)
    rare = counts[column] <= few
    who, what = owner[rare], column[rare]
    for gap in range(1, few):
        same = what[gap:] == what[:-gap]
        if not same.any():
            break
        np.add.at(common, (who[:-gap][same], who[gap:][same]), 1)
    common += common.T
    who, what = owner[~rare], np.unique(column[~rare], return_inverse=True)[1]
    for start in range(0, int(what.max(initial=-1)) + 1, width):
        here = slice(*np.searchsorted(what, [start, start + width]))
        slab = np.zeros((n, width), np.float32)
        slab[who[here], what[here] - start] = 1
        common += slab @ slab.T
    return common


def _link_arms(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = table["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy()).astype(np.float32)
        common = common_counts(np.repeat(np.arange(len(ids)), sizes.astype(np.int64)), sets.flatten().to_numpy(), len(ids))
        linked = np.empty(common.shape, bool)
        for k, row in enumerate(common):
            linked[k] = 100.0 * row.astype(np.float64) >= percent * (sizes[k] + sizes - row).astype(np.float64)
        least = smallest_reachable(linked, ids)
        moved = least != ids
        return pa.table({"a": ids[moved], "b": least[moved]})

    return run


def _confirmed(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The star edges whose full sets are similar enough."""
    arm = sets.select(F.col("doc_id").alias("arm"), F.col("shingles").alias("s"))
    centre = sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("t"))
    both = F.size(F.array_intersect("s", "t"))
    return (stars.join(arm, "arm").join(centre, "centre")
            .select(F.col("arm").alias("a"), F.col("centre").alias("b"), both.alias("n"),
                    (F.size("s") + F.size("t")).alias("total"))
            .where(100 * F.col("n") >= percent * (F.col("total") - F.col("n"))).select("a", "b"))


def _between_arms(stars: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between arms of one centre that the confirmed edges leave in different components.

    A centre may have a large share of all arms, so its arms are never
    brought together: they learn their number of blocks from the centre's
    totals and go straight to their pairs of blocks.
    """
    found = connected_components(links)
    weights = sets.select("doc_id", F.size("shingles").alias("weight"))
    arms = materialize(
        stars.join(found, stars["arm"] == found["node"], "left")
        .select("centre", F.col("arm").alias("doc_id"), F.coalesce("component", "arm").alias("component"))
        .join(weights, "doc_id"), "arms")
    open_centres = materialize(
        arms.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_arms"),
                                   blocks_for(BLOCK_ROWS, F.col("weight"), BLOCK_SHINGLES))
        .where("low < high").select("centre", "n_arms", "n_blocks"), "open-centres")
    members = join_groups(arms.select("centre", "doc_id"), open_centres, ["centre"], "n_arms", arms.count())
    return (deal_blocks(members, "doc_id").select("centre", "i", "j", "doc_id").join(sets, "doc_id")
            .groupBy("centre", "i", "j").applyInArrow(_link_arms(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words end at ASCII white space and A-Z count as a-z; a set holds the
    distinct runs of ``size`` words, or the whole sequence where there are
    fewer.  Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (doc_id = component_id).  Null texts and texts without words have no
    shingles and no links.  A row without doc_id joins the group of its exact
    copies and is never kept; rows that repeat a doc_id each get their own
    result.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, size, percent), "fingerprints")
    texts = (prints.where("n_shingles > 0").groupBy("digest")
             .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))
    buckets = texts.where("first_id is not null").select(
        F.explode("bands").alias("bucket"), F.col("first_id").alias("doc_id"))
    stars = materialize(star_edges(buckets), "stars")
    nodes = stars.select(F.explode(F.array("arm", "centre")).alias("doc_id")).distinct()
    texts_of = pick_rows(docs.select(F.col("doc_id").cast("long"), "text"), nodes, "doc_id")
    sets = materialize(_shingle_sets(texts_of, size), "shingle-sets")
    links = materialize(_confirmed(stars, sets, percent), "links")
    found = connected_components(links.union(_between_arms(stars, sets, links, percent)))
    groups = (texts.select("digest", "first_id").join(found, F.col("first_id") == F.col("node"), "left")
              .select("digest", F.coalesce("component", "first_id").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (prints.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))
