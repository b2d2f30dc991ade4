"""Joins that hold for long texts and for keys with a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most ids that are sent to every executor: 8 MB.
BROADCAST_IDS = 1_000_000
#: A group with more than this share of all rows is joined without a shuffle, so at most so many groups are.
LARGE_SHARE = 10_000


def pick_rows(rows: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``key`` is in ``ids`` (left_semi), or is not (left_anti).

    Up to ``BROADCAST_IDS`` ids go to the rows, which spares a shuffle of
    their texts; more are joined by shuffling both sides.  ``ids`` holds only
    the key, a long, and is read twice, so it should be a written table.
    """
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per value of ``keys`` (``how``: inner or left).

    ``size`` is a column of ``groups``: at least the rows of the group.  All
    sizes add up to ``total`` at most, so fewer than ``LARGE_SHARE`` groups
    are larger than ``total / LARGE_SHARE``.  Those are sent to the rows, and
    only rows of smaller groups are shuffled: no task gets a large group.
    Both inputs are read twice, so they should be written tables.
    """
    is_large = F.col(size) > total / LARGE_SHARE
    large = F.broadcast(groups.where(is_large))
    rest = rows.join(F.broadcast(groups.where(is_large).select(*keys)), keys, "left_anti")
    return rows.join(large, keys).unionByName(rest.join(groups.where(~is_large), keys, how))
