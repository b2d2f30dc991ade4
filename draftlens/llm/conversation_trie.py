"""The prefix trie of conversations, with subtree totals over centroid paths.

Every distinct sequence of first turns is a node.  Its weight, the rows of all
conversations that run through or below it, is known from one aggregation.
Nodes whose weights have the same power of two form chains: these are the
centroid paths.  Cutting them out splits each component of the forest of parent
edges into components of at most half its weight, and so on, so that from any
node at most 64 paths lead to the top, however deep the trie is.  A subtree
total is then made without walking up node by node: the total of each path is
added where the paths above it are left, and sums run along each path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.llm.joins import join_groups
from draftlens.operators.ranking import numbered
from draftlens.session import materialize

#: Rows of one piece of a running sum, and conversations whose ids are joined to one string.
PIECE, IDS = 4096, 500
#: Bits of each of the two hashes that make the code of a turn.
CODE_BITS = 45


def running_sums(df: DataFrame, by: list[str], at: str, values: list[str], downwards: bool = False) -> DataFrame:
    """Replace ``values`` by their sums over the rows of the group up to this one, in the order of the integer ``at``.

    ``downwards`` sums from the largest ``at`` instead.  Pieces of ``PIECE``
    positions are summed apart and then shifted by the pieces before them, so
    a group of any length is spread over many tasks.
    """
    order = (lambda c: F.col(c).desc()) if downwards else F.col
    cut = df.withColumn("_piece", F.floor(F.col(at) / PIECE))
    before = Window.partitionBy(*by).orderBy(order("_piece")).rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut.groupBy(*by, "_piece").agg(*[F.sum(v).alias(v) for v in values]).select(
        *by, "_piece", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    own = Window.partitionBy(*by, "_piece").orderBy(order(at)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (cut.withColumns({v: F.sum(v).over(own) for v in values}).join(shifts, [*by, "_piece"])
            .withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).drop("_piece", *[f"_{v}" for v in values]))


def _code(*content: Column) -> Column:
    """A number of 90 bits from two hashes."""
    high, low = (F.pmod(F.xxhash64(F.lit(seed), *content), F.lit(1 << CODE_BITS)).cast("decimal(14,0)") for seed in (1, 2))
    return high * F.lit(1 << CODE_BITS).cast("decimal(14,0)") + low


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, n_turns, words, code) for each prefix of each conversation, the empty one included.

    Prefixes are equal where ``depth`` and ``code`` are: the code is the sum
    of one number for each turn and its place.
    """
    said = turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = numbered(said, ["conv_id"], ["turn", "role", "text"], "before", "n_turns").withColumn("depth", F.col("before") + 1)
    placed = placed.select("conv_id", "depth", "n_turns", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
                           _code("depth", "role", "text").alias("code"))
    placed = materialize(placed, "turn-codes")
    ids = placed.where("depth = 1").select("conv_id", "n_turns")
    if conversations is not None:
        ids = (conversations.select(F.col("conv_id").cast("long")).dropna().distinct().join(ids, "conv_id", "full")
               .select("conv_id", F.coalesce("n_turns", F.lit(0).cast("long")).alias("n_turns")))
    zero = F.lit(0).cast("long")
    empty = ids.select("conv_id", zero.alias("depth"), "n_turns", zero.alias("words"), F.lit(0).cast("decimal(38,0)").alias("code"))
    return running_sums(placed, ["conv_id"], "depth", ["code"]).withColumn("code", F.col("code").cast("decimal(38,0)")).unionByName(empty)


def _ends(members: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of nodes at which conversations end: the digest of their sorted ids, joined by commas.

    Ids are first joined in pieces, so the task that digests a node reads few
    rows however many conversations end there, and it holds a batch at a time.
    """
    node = ["node", "depth"]
    ends = numbered(members.where("depth = n_turns").select("node", "depth", "conv_id"), node, ["conv_id"], "nth", "n")
    texts = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = (ends.groupBy(*node, F.floor(F.col("nth") / IDS).alias("piece")).agg(F.array_join(texts, ",").alias("ids"))
              .repartition(*node).sortWithinPartitions(*node, "piece"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("node", "depth", "ids"))):
                if now == (conv, depth):
                    digest.update(f",{ids}".encode())
                    continue
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (conv, depth), hashlib.sha256(ids.encode())
            yield rows(done)
        if now:
            yield rows([(*now, digest.hexdigest())])

    def rows(done: list) -> pa.RecordBatch:
        convs, depths, digests = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())],
                                          ["conv_id", "depth", "ends_sha256"])

    return pieces.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations.

    ``turns`` has conv_id, turn, role and text.  Turns are sorted by ``turn``
    (null first), then role and text; null roles and texts are empty, repeated
    rows are repeated turns, and rows without conv_id are left out.
    ``conversations`` (conv_id) may name others that have no turn.  Other
    columns are ignored; without any conversation there is no row.  Returns
    ``conv_id`` (the smallest conversation of the node, its members being
    those that start with its turns), ``depth`` (its turns),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes of the subtree), ``saved_tokens`` (words of last turns
    that members after the first repeat, over the subtree) and ``ends_sha256``
    (digest of the members without further turns).
    """
    prefixes = materialize(_prefixes(turns, conversations), "prefixes")
    total = prefixes.count()
    nodes = materialize(prefixes.groupBy("depth", "code").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight")), "nodes")
    members = materialize(join_groups(prefixes.drop("words"), nodes, ["depth", "code"], "n_convs", total).select(
        "conv_id", "depth", "n_turns", "node", "n_convs", "words", F.length(F.bin("weight")).alias("level"),
        (F.col("weight") == F.col("n_convs")).cast("long").alias("leaf")), "members")

    # The stretch of each conversation on each centroid path; a path is named by its top node.
    runs = materialize(members.groupBy("conv_id", "level").agg(
        F.min("depth").alias("top"), F.max("depth").alias("last"), F.min_by("node", "depth").alias("path"),
        F.count("*").alias("length")), "stretches")
    own = members.where("conv_id = node").select(
        "conv_id", "depth", "level", "n_convs", F.col("leaf").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    own = materialize(join_groups(own, runs.drop("last"), ["conv_id", "level"], "length", total), "trie")

    sums = ["n_leaves", "saved_tokens"]
    add = [F.sum(c).alias(c) for c in sums]
    totals = own.groupBy(F.col("path").alias("conv_id"), F.col("top").alias("from"), F.col("level").alias("below")).agg(*add)
    added = totals.join(runs, "conv_id").where("level > below").select("path", "top", F.col("last").alias("depth"), *sums)
    values = own.select("path", "top", "depth", *sums).unionByName(added).groupBy("path", "top", "depth").agg(*add)
    rolled = running_sums(values, ["path", "top"], "depth", sums, downwards=True)

    above = members.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    linked = own.drop(*sums).join(above, ["conv_id", "depth"], "left")
    children = linked.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    return (linked.join(rolled, ["path", "top", "depth"]).join(children, ["conv_id", "depth"], "left")
            .join(_ends(members), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                    *sums, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
