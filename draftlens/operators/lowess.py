"""Robust locally weighted regression (Cleveland 1979) of many keys at once.

Each point is fitted by a line through its k = floor(frac * n) nearest points
with tricube weights, then refitted in rounds that lower the weight of points
with large residuals.  In one dimension the k nearest points are a run of the
sorted sample, and within a run the tricube weight is a polynomial of x on
either side of the fitted point.  So the sorted sample is cut into blocks:
blocks that lie wholly inside the run and on one side count by their moments,
and only the blocks at the run's ends and around the fitted point are sent to
it.  These are cut into small parts, and again only the parts at the ends and
around the point are read point by point.  The result is exact, and both the
rows that move between tasks and the work grow about with n.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.ranking import exact_quantiles, numbered
from draftlens.session import discard, materialize

BLOCK = 4096
# Points of a block that are fitted together.
STEP = 64
TASKS_PER_CORE = 4
# A weight has degree 9 in x; a line's sums multiply it by x squared, or by x and y.
X_MOMENTS, Y_MOMENTS = 12, 11
# A power of a sum, (a + b) ** DEGREE[r, q], holds a ** r * b ** q as often as CHOICES[r, q].
DEGREE = np.add.outer(np.arange(X_MOMENTS), np.arange(X_MOMENTS))
CHOICES = np.array([[comb(r + q, q) for q in range(X_MOMENTS)] for r in range(X_MOMENTS)], float)
POINT = ["_i", "_x", "_y", "_tie_y", "_left", "_reach"]
BLOCK_FIELDS = ["_block", "_k", "_middle", "_half"]


def lowess_knots(pairs: DataFrame, keys: list[str], x: str, y: str, *, frac: float = 0.3, iterations: int = 3,
                 block: int = BLOCK) -> DataFrame:
    """Fitted values (key..., kx, ky) at every distinct x of each key.

    ``pairs`` holds no nulls in x and y; rows with a null key have no curve.
    ``block`` is the least number of points in a block and doesn't change the result.
    """
    made = []
    spark = pairs.sparkSession
    points = _with_runs(pairs.select(*keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")),
                        keys, frac, block, made)
    reads = materialize(_blocks_to_read(points, keys), "lowess-reads", made)
    blocks = _in_blocks(points, keys)
    for left in range(iterations, -1, -1):
        blocks = materialize(_fit(blocks, reads, keys), "lowess-fits", made)
        if left:
            missed = blocks.select(*keys, F.explode("_miss").alias("_miss"))
            medians = exact_quantiles(missed, keys, "_miss", [0.5], "_q").select(*keys, F.col("_q")[0].alias("_median"))
            blocks = blocks.drop("_median").join(F.broadcast(medians), keys)
    fitted = blocks.select(*keys, F.explode(F.arrays_zip("_x", "_fit")).alias("_point"))
    # tied points share their fit
    knots = materialize(fitted.groupBy(*keys, F.col("_point._x").alias("kx")).agg(F.min("_point._fit").alias("ky")), "lowess-knots")
    for path in made:
        discard(spark, path)
    return knots


def _with_runs(points: DataFrame, keys: list[str], frac: float, block: int, made: list[str]) -> DataFrame:
    """A row for each block of the sorted points; arrays hold their values, the first positions of their runs of neighbours and the runs' reach."""
    points = numbered(points, keys, ["_x", "_y"], "_i", "_n", made)
    size = F.greatest(F.lit(block), F.ceil(F.sqrt("_n")))
    k = F.greatest(F.floor(F.col("_n") * frac + 1e-10), F.lit(1)).cast("long")
    blocks = (points.groupBy(*keys, F.floor(F.col("_i") / size).alias("_block"), (F.floor(F.col("_i") / size) * size).alias("_first"), k.alias("_k"), "_n")
              .agg(F.sort_array(F.collect_list(F.struct("_x", "_y"))).alias("_points"))
              .select(*keys, "_block", "_first", "_k", "_n", "_points._x", "_points._y"))
    blocks = materialize(blocks, "lowess-points", made)
    x, y, high = F.col("_x"), F.col("_y"), F.element_at("_x", -1)
    ends = blocks.select(*keys, "_block", "_first", "_k", "_n", x[0].alias("_low"), high.alias("_high"), y[0].alias("_low_y"),
                         F.element_at(y, F.array_position(x, high).cast("int")).alias("_high_y"))
    bounds = ends.select(*keys, F.col("_block").alias("_for"), "_block", F.col("_first").alias("_from"), F.col("_first").alias("_to"), F.col("_low_y").alias("_start_y"))
    near = ends.groupBy(*keys).applyInPandas(lambda rows: _run_bounds(rows, keys), bounds.schema)
    read = F.broadcast(near).join(blocks.drop("_n"), [*keys, "_block"]).withColumn("_y", F.when(F.col("_block") == F.col("_for"), y))
    lists = {"_i": "array<bigint>", "_x": "array<double>", "_y": "array<double>", "_tie_y": "array<double>", "_left": "array<bigint>", "_reach": "array<double>"}
    schema = blocks.select(*keys, "_block", "_k", F.lit(0.0).alias("_middle"), F.lit(0.0).alias("_half"), *[F.lit(None).cast(lists[c]).alias(c) for c in POINT]).schema
    runs = _by_block(read, keys).applyInPandas(lambda rows: _find_runs(rows, keys), schema)
    return materialize(runs, "lowess-runs", made)


def _by_block(read: DataFrame, keys: list[str]):
    """Group what is read for each block.

    Few bytes take much work here: a fixed number of partitions, some for each core, keeps adaptive execution from merging them.
    """
    tasks = TASKS_PER_CORE * read.sparkSession.sparkContext.defaultParallelism
    return read.repartition(tasks, *keys, "_for").groupBy(*keys, "_for")


def _run_bounds(ends: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """For each block of a key, from the ends of all its blocks: the positions between which its points' runs start, and the blocks that tell them exactly.

    A run moves right past position l while x lies beyond the middle of x[l] and x[l + k].  The ends of the blocks of l and l + k bound that middle.
    """
    ends = ends.sort_values("_block")
    first, low, high = (ends[c].to_numpy() for c in ("_first", "_low", "_high"))
    k, n = ends["_k"].iloc[0], ends["_n"].iloc[0]

    def block_of(position):
        return np.searchsorted(first, position, "right") - 1

    steps = np.unique(np.concatenate([first, first - k]))
    steps = steps[(steps >= 0) & (steps < n - k)]
    here, there, stops = block_of(steps), block_of(steps + k), np.append(steps, n - k)
    begin = stops[np.searchsorted((high[here] + high[there]) / 2, low)]
    end = stops[np.searchsorted((low[here] + low[there]) / 2, high)]
    read, start_y, last_y = [], None, None
    for own, (x, y, before) in enumerate(zip(low, ends["_low_y"], np.append(np.nan, high[:-1]))):
        start_y = last_y if x == before else y  # tied points may begin in an earlier block
        last_y = start_y if x == high[own] else ends["_high_y"].iloc[own]
        spans = [(begin[own], end[own]), (begin[own] + k - 1, min(end[own] + k, n - 1))]
        sources = {own}.union(*[range(block_of(start), block_of(stop) + 1) for start, stop in spans])
        read += [(own, source, begin[own], end[own], start_y) for source in sources]
    found = pd.DataFrame(read, columns=["_for", "_block", "_from", "_to", "_start_y"])
    return found.assign(**{key: ends[key].iloc[0] for key in keys})


def _find_runs(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Add the runs of all points of one block, from the blocks where they start and end."""
    rows = rows.sort_values("_block")
    own = rows[rows["_block"] == rows["_for"]].iloc[0]
    k, x, y = own["_k"], own["_x"], own["_y"]
    places = np.concatenate([first + np.arange(len(values)) for first, values in zip(rows["_first"], rows["_x"])])
    values = np.concatenate(rows["_x"].to_list())

    def value(position):
        return values[np.searchsorted(places, position)]

    starts = np.arange(own["_from"], own["_to"])
    left = own["_from"] + np.searchsorted((value(starts) + value(starts + k)) / 2, x)  # these middles are sorted
    tie = np.searchsorted(x, x)
    found = {"_i": own["_first"] + np.arange(len(x)), "_x": x, "_y": y, "_tie_y": np.where(tie == 0, own["_start_y"], y[tie]), "_left": left,
             "_reach": np.maximum(x - value(left), value(left + k - 1) - x)}
    return pd.DataFrame({**{c: [own[c]] for c in [*keys, "_block", "_k"]}, "_middle": [(x[0] + x[-1]) / 2], "_half": [(x[-1] - x[0]) / 2],
                         **{c: [v] for c, v in found.items()}})


def _blocks_to_read(points: DataFrame, keys: list[str]) -> DataFrame:
    """For each block the blocks that its points' runs touch; ``_whole`` where every run holds all of that block."""
    blocks = points.select(*keys, "_block", "_k", F.element_at("_i", -1).alias("_last"), F.col("_left")[0].alias("_from"), F.element_at("_left", -1).alias("_to"))
    # all blocks of a key but its last have one size, which the first block tells
    size = blocks.where(F.col("_block") == 0).select(*keys, (F.col("_last") + 1).alias("_size"))
    own, end = F.col("_block"), F.col("_to") + F.col("_k") - 1
    read = F.array_union(F.sequence(F.floor(F.col("_from") / F.col("_size")), F.floor(end / F.col("_size"))), F.array(own))
    source = F.col("_source")
    return (blocks.join(size, keys).withColumn("_source", F.explode(read))
            .select(*keys, own.alias("_for"), source.alias("_block"),
                    ((source != own) & (source * F.col("_size") >= F.col("_to"))
                     & ((source + 1) * F.col("_size") <= F.col("_from") + F.col("_k"))).alias("_whole")))


def _in_blocks(points: DataFrame, keys: list[str]) -> DataFrame:
    """The blocks before the first round: all points are trusted."""
    return points.select(*keys, *BLOCK_FIELDS, *POINT, F.transform("_x", lambda _: F.lit(0.0)).alias("_miss"), F.lit(0.0).alias("_median"))


def _fit(blocks: DataFrame, reads: DataFrame, keys: list[str]) -> DataFrame:
    """Set ``_fit`` and the absolute residuals ``_miss`` of all points, a task call for each block."""
    kept = [*keys, *BLOCK_FIELDS, *POINT]
    weighted = blocks.select(*kept, "_miss", "_median")
    weighted = weighted.mapInPandas(_weigh, weighted.drop("_miss", "_median").withColumns({"_trust": F.col("_x"), "_moments": F.col("_x")}).schema)
    mine = F.col("_block") == F.col("_for")
    read = F.broadcast(reads).join(weighted, [*keys, "_block"]).select(
        *keys, "_for", *BLOCK_FIELDS, "_whole", F.col("_i")[0].alias("_first"), F.size("_i").alias("_size"), F.when(F.col("_whole"), F.col("_moments")).alias("_moments"),
        *[F.when(mine if c in ("_tie_y", "_left", "_reach") else ~F.col("_whole"), F.col(c)).alias(c) for c in [*POINT, "_trust"]])
    schema = blocks.select(*kept, F.col("_x").alias("_fit"), F.col("_x").alias("_miss")).schema
    return _by_block(read, keys).applyInPandas(lambda rows: _fit_block(rows, [*keys, *BLOCK_FIELDS]), schema)


def _weigh(batches):
    """Set ``_trust``, the bisquare weight of the residual over six median absolute residuals of the key, and the moments of each block."""
    for blocks in batches:
        trusts, moments = [], []
        for x, y, miss, median, middle, half in zip(*[blocks[c] for c in ("_x", "_y", "_miss", "_median", "_middle", "_half")]):
            scaled = np.minimum(miss / (6 * median), 1) if median > 0 else (miss != 0) * 1.0
            trust = (1 - scaled * scaled) ** 2
            powers = trust * _powers((x - middle) / half if half > 0 else np.zeros(len(x)), X_MOMENTS)
            trusts.append(trust)
            moments.append(np.concatenate([powers.sum(axis=1), powers[:Y_MOMENTS] @ y, [np.count_nonzero(trust)]]))
        yield blocks.drop(columns=["_miss", "_median"]).assign(_trust=trusts, _moments=moments)


def cube(v: np.ndarray) -> np.ndarray:
    out = v * v
    out *= v
    return out


def _fit_block(rows: pd.DataFrame, shared: list[str]) -> pd.DataFrame:
    """Lines at all points of one block from the blocks that their runs touch.

    Points are fitted in parts of ``STEP``.  What lies inside all runs of a part
    is summed up once for its left and once for its right side; only the parts
    at the ends of the runs and the part itself are read point by point.
    """
    rows = rows.sort_values("_block")
    own = rows[rows["_block"] == rows["_for"]].iloc[0]
    sources = _Parts(rows)
    begins = np.arange(0, len(own["_i"]), STEP)
    ends = np.minimum(begins + STEP, len(own["_i"]))
    low, high = own["_left"][begins], own["_left"][ends - 1]  # runs start in the order of their points
    touched = np.searchsorted(sources.first, low, "right") - 1, np.searchsorted(sources.first, high + own["_k"], "left")
    inside = np.searchsorted(sources.first, high, "left"), np.searchsorted(sources.last, low + own["_k"], "left")
    self_at = np.searchsorted(sources.first, own["_i"][begins])
    x, left = own["_x"][:, None], own["_left"][:, None]
    reach = np.where(own["_reach"] > 0, own["_reach"], 1.0)[:, None]
    sums = np.zeros((6, len(x)))  # of weights w, w u, w u^2, w y, w u y, and the points with a weight; u = distance / reach
    sides = np.zeros((len(begins), 2, X_MOMENTS + Y_MOMENTS + 3))
    for part, (begin, end, start, stop, inner, outer, me) in enumerate(zip(begins, ends, *touched, *inside, self_at)):
        if inner < outer:
            sides[part] = sources.merged(inner, min(outer, me)), sources.merged(max(inner, me + 1), outer)
            read = [(start, inner), (me, me + (inner <= me < outer)), (outer, stop)]
        else:
            read = [(start, stop)]
        at = np.concatenate([sources.points(*ends_of) for ends_of in read if ends_of[0] < ends_of[1]])
        i, from_x, from_y, trust = sources.values[:, at]
        u = from_x - x[begin:end]
        u /= reach[begin:end]
        w = np.abs(u)
        w = cube(np.minimum(w, 1, out=w))
        w = cube(np.subtract(1, w, out=w))
        w *= trust
        if own["_reach"][begin:end].min() <= 0:  # otherwise points outside the run are too far away to have a weight
            w[(i < left[begin:end]) | (i >= left[begin:end] + own["_k"])] = 0
        wu = w * u
        sums[:, begin:end] = w.sum(1), wu.sum(1), (wu * u).sum(1), w @ from_y, wu @ from_y, np.count_nonzero(w, axis=1)
    sums += _sums_by_moments(np.repeat(sides, ends - begins, axis=0), x, reach)
    weight = np.maximum(sums[0], 1e-300)
    u, y = sums[1] / weight, sums[3] / weight
    spread, slope = sums[2] / weight - u * u, sums[4] / weight - u * y
    sloped = spread * reach[:, 0] ** 2 > 1e-12
    fit = np.where(sloped, y - u * slope / np.where(sloped, spread, 1), y)
    fit = np.where((sums[0] <= 0) | (sums[5] <= 1), own["_tie_y"], fit)
    return pd.DataFrame({**{c: [own[c]] for c in [*shared, *POINT]}, "_fit": [fit], "_miss": [np.abs(own["_y"] - fit)]})


def _powers(of: np.ndarray, number: int) -> np.ndarray:
    powers = np.ones((number, *of.shape))
    for p in range(1, number):
        np.multiply(powers[p - 1], of, out=powers[p])
    return powers


class _Parts:
    """The blocks read for one block in the order of their points: whole ones as they are, the others in parts of ``STEP`` points."""

    def __init__(self, rows: pd.DataFrame):
        near, whole = rows[~rows["_whole"]], rows[rows["_whole"]]
        self.values = np.stack([np.concatenate(near[c].to_list()) for c in ("_i", "_x", "_y", "_trust")])
        i, x, y, trust = self.values
        stops = near["_size"].to_numpy().cumsum()
        begin = np.concatenate([np.arange(stop - size, stop, STEP) for size, stop in zip(near["_size"], stops)])
        end = np.append(begin[1:], len(i))
        middle, half = (x[end - 1] + x[begin]) / 2, (x[end - 1] - x[begin]) / 2
        away, width = x - np.repeat(middle, end - begin), np.repeat(half, end - begin)
        powers = trust * _powers(np.divide(away, width, out=np.zeros(len(x)), where=width > 0), X_MOMENTS)
        moments = np.add.reduceat(np.concatenate([powers, powers[:Y_MOMENTS] * y, [trust > 0]]), begin, axis=1)
        first = np.concatenate([i[begin], whole["_first"]])
        order = np.argsort(first)
        self.first, self.last = first[order], np.concatenate([i[end - 1], whole["_first"] + whole["_size"] - 1])[order]
        none = np.zeros(len(whole), int)  # whole blocks lie inside all runs, so their points are never read
        self.begin, self.end = np.concatenate([begin, none])[order], np.concatenate([end, none])[order]
        self.middle, self.half = np.concatenate([middle, whole["_middle"]])[order], np.concatenate([half, whole["_half"]])[order]
        self.moments = np.concatenate([moments, *[np.array(m)[:, None] for m in whole["_moments"]]], axis=1)[:, order]

    def points(self, start: int, stop: int) -> np.ndarray:
        return np.arange(self.begin[start], self.end[stop - 1])

    def merged(self, start: int, stop: int) -> np.ndarray:
        """Moments of neighbouring parts taken together, then the middle and half width of the x that they span."""
        if start >= stop:
            return np.zeros(X_MOMENTS + Y_MOMENTS + 3)
        middle, half, moments = self.middle[start:stop], self.half[start:stop], self.moments[:, start:stop]
        low, high = middle[0] - half[0], middle[-1] + half[-1]
        center, width = (low + high) / 2, (high - low) / 2
        a, b = _powers((middle - center) / (width or 1.0), X_MOMENTS), _powers(half / (width or 1.0), X_MOMENTS)
        xs = np.bincount(DEGREE.ravel(), (CHOICES * (a @ (b * moments[:X_MOMENTS]).T)).ravel())[:X_MOMENTS]
        ys = np.bincount(DEGREE[:, :Y_MOMENTS].ravel(), (CHOICES[:, :Y_MOMENTS] * (a @ (b[:Y_MOMENTS] * moments[X_MOMENTS:-1]).T)).ravel())[:Y_MOMENTS]
        return np.concatenate([xs, ys, [moments[-1].sum(), center, width]])


def _sums_by_moments(sides: np.ndarray, x: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """The sums of :func:`_fit_block` over what lies inside the run of each point x, on its left and on its right.

    With u = a + b z the powers of u are sums of the moments of z.  As |a| + b
    is at most 1, no digits are lost.
    """
    side = np.array([-1.0, 1.0])
    middle, half = sides[:, :, -2], sides[:, :, -1]
    there = sides[:, :, -3] > 0
    a, b = _powers(np.where(there, (middle - x) / reach, 0.0), X_MOMENTS), _powers(half / reach, X_MOMENTS)

    def powers(of_z: np.ndarray) -> list[np.ndarray]:
        scaled = [b[q] * of_z[:, :, q] for q in range(of_z.shape[2])]
        return [sum(comb(p, q) * a[p - q] * scaled[q] for q in range(p + 1)) for p in range(len(scaled))]

    def weighted(of_u: list[np.ndarray], p: int) -> np.ndarray:
        return (of_u[p] - 3 * side * of_u[p + 3] + 3 * of_u[p + 6] - side * of_u[p + 9]).sum(1)

    ones, ys = powers(sides[:, :, :X_MOMENTS]), powers(sides[:, :, X_MOMENTS:X_MOMENTS + Y_MOMENTS])
    return np.stack([weighted(ones, 0), weighted(ones, 1), weighted(ones, 2), weighted(ys, 0), weighted(ys, 1), sides[:, :, -3].sum(1)])
