"""Exact cosine range join of vectors that share a label.

Unit vectors with cosine >= c are at most sqrt(2 - 2c) apart.  Pivots split
each large label into cells, one around each pivot.  By the triangle inequality,
a vector has partners in another cell only if the border is within that distance.
Of two cells one takes such vectors from the other as guests, so two vectors
meet exactly once, in the home cell of one of them, and the cells can be joined
independently.  Cells are compared in pairs of bounded blocks, so one dense cell
is shared among many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.blocks import block_pairs, smallest_reachable
from draftlens.llm.graph import connected_components
from draftlens.session import materialize

#: Distinct vectors that a cell should hold, the most pivots that the driver gathers, rows of a block.
CELL_ROWS, MAX_PIVOTS, BLOCK_ROWS = 4000, 4096, 1500

SPACE = ["label", "dims"]


def _usable(embedding) -> F.Column:
    """Not null, all components finite, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(embedding, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a double matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pivots(vectors: DataFrame) -> dict[tuple, np.ndarray]:
    """Pivots of every label with more than a cell's rows: at most ``MAX_PIVOTS`` in all."""
    sizes = materialize(vectors.groupBy(*SPACE).count(), "label-sizes")
    rows = max(CELL_ROWS, math.ceil((sizes.agg(F.sum("count")).first()[0] or 0) / MAX_PIVOTS))
    dealt = (vectors.join(sizes.where(F.col("count") > rows), SPACE)
             .withColumn("draw", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / rows))))
    chosen = dealt.groupBy(*SPACE, "draw").agg(F.min_by("embedding", F.xxhash64("vec_id", F.lit(1))).alias("embedding"))
    found: dict[tuple, list] = {}
    for row in chosen.orderBy(*SPACE, "draw").collect():
        found.setdefault((row["label"], row["dims"]), []).append(row["embedding"])
    return {space: _unit(np.array(rows, np.float64)) for space, rows in found.items()}


def _cells(vectors: DataFrame, pivots: dict[tuple, np.ndarray], reach: float) -> DataFrame:
    """Each vector in the cell of its nearest pivot (``home``) and copied as a guest to cells within ``reach``.

    Of two cells, the one with the larger number takes the guests if the sum of both is even, else the other:
    each cell then takes them from about half of the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(list(zip(batch["label"].to_pylist(), batch["dims"].to_pylist())), dtype="O,O")
            rows, cells, homes = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, bool)]
            for space in set(spaces.tolist()):
                here = np.flatnonzero(spaces == np.array(space, spaces.dtype))
                if space not in pivots:
                    rows.append(here), cells.append(np.zeros(len(here), np.int32)), homes.append(np.ones(len(here), bool))
                    continue
                centres = pivots[space]
                near = _unit(_matrix(batch["embedding"].take(pa.array(here)))) @ centres.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))[home]
                border = (near[np.arange(len(here)), home][:, None] - near) / apart
                to = np.arange(len(centres))
                takes = (home[:, None] % 2 == to % 2) == (to > home[:, None])
                row, cell = np.nonzero((border <= reach + 1e-9) & takes | (to == home[:, None]))
                rows.append(here[row]), cells.append(cell.astype(np.int32)), homes.append(home[row] == cell)
            copied = batch.take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*copied.columns, pa.array(np.concatenate(cells)), pa.array(np.concatenate(homes))],
                                             [*batch.schema.names, "cell", "home"])

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(run, f"{schema}, cell int, home boolean")


def _compare(cosine: float):
    """Counts the links of vectors and joins linked vectors to their smallest id, within a pair of blocks."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, own = (table[c].to_numpy() for c in ("vec_id", "copies", "own"))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        rows = _matrix(table["embedding"])
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        norms = np.linalg.norm(rows, axis=1)
        linked, counts = np.zeros((len(ids), len(ids)), bool), np.zeros(len(ids), np.int64)
        first, second = np.flatnonzero(own == i), np.flatnonzero(own == j)
        others = rows[second]
        for start in range(0, len(first), 256):
            a, skip = first[start:start + 256], start if i == j else 0
            b = second[skip:]
            close = rows[a] @ others[skip:].T / (norms[a, None] * norms[b]) >= cosine
            if i == j:
                close = np.triu(close, 1)  # each pair once, and no vector with itself
            some = close.any(axis=1)
            a, close = a[some], close[some]
            linked[np.ix_(a, b)] = close
            counts[a] += close @ copies[b]
            counts[b] += copies[a] @ close
        found = np.flatnonzero(counts)
        linked = linked[np.ix_(found, found)]
        return pa.table({"node": ids[found], "n": counts[found], "low": smallest_reachable(linked | linked.T, ids[found])})

    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``cosine``, computed in double precision.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest vec_id reachable)
    and ``kept`` (vec_id = component_id).  Rows link with nothing where the
    label, the vec_id or the vector is null, the vector is empty or zero, or
    a component is null or not finite; vectors of different lengths never
    link.  Equal vectors are joined once and counted as often as they occur.
    A vec_id that is repeated with different vectors pools their links.
    Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable("embedding")
    distinct = materialize(
        rows.where(usable).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding")), "distinct-vectors")
    cells = _cells(distinct, _pivots(distinct), math.sqrt(2 - 2 * cosine))
    dealt = block_pairs(materialize(cells, "vector-cells"), [*SPACE, "cell"], "vec_id", BLOCK_ROWS, F.col("dims"), 8_000_000, "home")
    links = materialize(dealt.groupBy(*SPACE, "cell", "i", "j")
                        .applyInArrow(_compare(cosine), "node long, n long, low long"), "vector-links")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    components = connected_components(links, "node", "low").withColumnRenamed("node", "vec_id")
    groups = (distinct.join(counts, distinct["vec_id"] == counts["node"], "left").join(components, "vec_id", "left")
              .select("label", "embedding", F.coalesce("component", "vec_id").alias("component_id"),
                      (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    keyed = rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.col("embedding")).alias("embedding"))
    component = F.coalesce("component_id", "vec_id")
    draw = F.xxhash64("label", "embedding").alias("draw")  # sorted by first, so that the join seldom compares whole vectors
    return keyed.select("*", draw).join(groups.select("*", draw), ["draw", "label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
