"""Comparing the members of large cells in pairs of bounded blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, cell: list[str], key: str, rows: int, weight: Column, most: int, home: str) -> DataFrame:
    """Copy each member to the pairs of blocks (``i`` <= ``j``) of its cell that hold it in block ``own``.

    Members at ``home`` in the cell, and its guests, are dealt by the hash of
    ``key`` into blocks of about ``rows`` rows and a total ``weight`` of about
    ``most``.  Home blocks are paired with all blocks and with themselves, but
    guests never with guests.  So no task holds a whole cell, however large it is.
    """
    at_home, n = F.col(home), F.col("n_blocks")
    sizes = (members.groupBy(*cell, home).agg(blocks_for(rows, weight, most)).groupBy(*cell)
             .agg(F.sum(F.when(at_home, n)).alias("homes"), F.coalesce(F.sum(F.when(~at_home, n)), F.lit(0)).alias("guests")))
    dealt = (members.join(sizes.where("homes > 0"), cell)
             .withColumn("n_blocks", F.when(at_home, F.col("homes")).otherwise(F.col("guests"))))
    first = F.when(at_home, F.lit(0)).otherwise(F.col("homes"))
    met = F.when(at_home, F.col("homes") + F.col("guests")).otherwise(F.col("homes"))
    return deal_blocks(dealt, key, first, met).drop("homes", "guests")


def blocks_for(rows: int, weight: Column, most: int) -> Column:
    """The aggregate ``n_blocks`` of a cell: blocks of about ``rows`` rows and a total ``weight`` of about ``most``."""
    return F.ceil(F.greatest(F.count("*") / rows, F.sum(weight) / most)).cast("int").alias("n_blocks")


def deal_blocks(members: DataFrame, key: str, first: Column | None = None, met: Column | None = None) -> DataFrame:
    """Copy members, which carry their ``n_blocks``, to all pairs of blocks (``i`` <= ``j``) that hold them in block ``own``.

    By default each two members of a cell meet in exactly one pair of different
    blocks, or in every pair that holds their common block; the pair (i, i)
    exists for each block.  ``first`` is the number of a member's first block,
    if not 0, and ``met`` how many blocks it is paired with, if not ``n_blocks``.
    """
    blocks = F.greatest("n_blocks", F.lit(1))
    own = F.pmod(F.xxhash64(key), blocks)
    return (members.withColumn("own", (own if first is None else first + own).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks if met is None else met).cast("int") - 1)))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
            .drop("n_blocks", "other"))


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest id that its links reach."""
    order = np.argsort(ids, kind="stable")
    label = np.empty(len(ids), np.int64)
    label[order] = np.arange(len(ids))
    todo = np.ones(len(ids), bool)
    for start in order:
        if not todo[start]:
            continue
        todo[start], front = False, np.array([start])
        while len(front):
            label[front] = label[start]
            reached = linked[front].any(axis=0) & todo
            todo[reached] = False
            front = np.flatnonzero(reached)
    return ids[order][label]
