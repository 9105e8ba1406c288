"""The tree of shared beginnings of conversations.

A node stands for a distinct sequence of first turns. It is named by a digest
that adds up a hash of every turn and its place, so the digests along a
conversation are running totals and a very long conversation can be split.

What a node tells about all nodes below it is summed in shards. A shard holds
consecutive conversations; it lists the distinct digests, gives each a slot by
a minimal perfect hash, scatters the values into flat arrays and adds them up
through the array of parent slots, deepest nodes first. A node's values enter
once: with the smallest conversation that has it. Shards thus send one row per
node, and their rows for a node add up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.tables import in_blocks, running_totals, whole_groups, written

#: Parents that hold more than this share of all nodes as children are looked up in every task.
LARGE_PARENT = 0.001
HALF = 0xFFFFFFFF


class PerfectHash:
    """Slots 0 to n-1 for n distinct 128-bit keys, and no slot for any other key.

    Keys that share a place with another key on one level move on to the next.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty_like(keys)
        taken = 0
        while len(keys):
            places = np.full(2 * len(keys), -1, np.int64)
            at = self._places(keys, len(self.levels), len(places))
            alone = np.bincount(at, minlength=len(places))[at] == 1
            slots = taken + np.arange(alone.sum())
            places[at[alone]] = slots
            self.keys[slots] = keys[alone]
            self.levels.append(places)
            taken, keys = taken + len(slots), keys[~alone]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ keys[:, 1]) * np.uint64(0xC4CEB9FE1A85EC53)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, found by comparing whole keys; -1 where there is none."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, places in enumerate(self.levels):
            slot = places[self._places(keys[left], level, len(places))]
            same = (slot >= 0) & (self.keys[slot] == keys[left]).all(axis=1)
            found[left[same]] = slot[same]
            left = left[slot < 0]
        return found


def subtree_sums(
    keys: np.ndarray, parents: np.ndarray, depth: np.ndarray, values: np.ndarray, continued: np.ndarray, carried: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(distinct keys, their values summed over all nodes below them, themselves included).

    Row k adds ``values[k]`` to node ``keys[k]``. Rows in ``continued`` go on
    where another shard stopped. That shard already has their ``carried`` sums,
    so these must not reach the nodes above them here.
    """
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    first = np.ones(len(keys), bool)
    first[1:] = (keys[order][1:] != keys[order][:-1]).any(axis=1)
    table = PerfectHash(keys[order[first]])
    slots, above = table.slots(keys), table.slots(parents)
    above[depth == 0] = -1
    sums = np.zeros((len(table.keys), values.shape[1]), np.int64)
    np.add.at(sums, slots, values)
    known = continued & (above >= 0)
    np.subtract.at(sums, above[known], carried[known])
    parent, level = np.empty(len(sums), np.int64), np.empty(len(sums), np.int64)
    parent[slots], level[slots] = above, depth
    deepest = np.argsort(-level, kind="stable")
    for nodes in np.split(deepest, np.flatnonzero(np.diff(level[deepest])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        np.add.at(sums, parent[nodes], sums[nodes])
    return table.keys, sums


def _digest(*lanes: str) -> Column:
    """Two running totals of 32-bit numbers as one 64-bit number."""
    high, low = (F.col(lane).bitwiseAND(F.lit(HALF)) for lane in lanes)
    return F.shiftleft(high, 32).bitwiseOR(low)


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth from 0, with the digests (a, b) of the node and (pa, pb) of its parent."""
    same = (F.col("role"), F.col("text"))
    hashed = turns.select(
        "conv_id", F.lit(1).alias("place"), "turn", F.xxhash64(*same).alias("h"), F.xxhash64(F.lit(1), *same).alias("g"),
        F.char_length("text").cast("long").alias("size"),
    )
    start = conversations.select("conv_id", *[F.lit(0).cast(hashed.schema[c].dataType).alias(c) for c in hashed.columns[1:]])
    order = [F.col("place").asc(), F.col("turn").asc_nulls_first(), F.col("h").asc(), F.col("g").asc()]
    placed = running_totals(in_blocks(hashed.unionByName(start), "conv_id", order, "turns"), "conv_id", order, {"depth": F.col("place").cast("long")})
    one, two = F.xxhash64("depth", "h", "g"), F.xxhash64("g", "depth", "h")
    halves = {"a1": F.shiftrightunsigned(one, 32), "a2": one.bitwiseAND(F.lit(HALF)), "b1": F.shiftrightunsigned(two, 32), "b2": two.bitwiseAND(F.lit(HALF))}
    own = {f"own_{name}": F.when(F.col("depth") == 0, 0).otherwise(half) for name, half in halves.items()}
    summed = running_totals(placed.withColumns(own), "conv_id", order, {name: F.col(f"own_{name}") for name in halves})
    above = summed.withColumns({f"p{name}": F.col(name) - F.col(f"own_{name}") for name in halves})
    return above.select(
        "conv_id", "block", "depth", "size", _digest("a1", "a2").alias("a"), _digest("b1", "b2").alias("b"),
        _digest("pa1", "pa2").alias("pa"), _digest("pb1", "pb2").alias("pb"),
    )


def id_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of the comma-joined ids of each node's rows (a, b, conv_id), ascending.

    Ids are joined where they lie sorted, so a node with very many of them
    leaves only few long texts to the task that hashes them in order.
    """

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (batch.column(k).to_numpy() for k in (0, 1))
                starts = np.r_[0, np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1]
                ids = batch.column(2).to_pylist()
                texts = [",".join(map(str, ids[s:e])) for s, e in zip(starts, [*starts[1:], len(ids)])]
                yield pa.RecordBatch.from_arrays([c.take(pa.array(starts)) for c in batch.columns] + [pa.array(texts)], ["a", "b", "first", "ids"])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}])

        for batch in batches:
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        yield row()
                    node, digest = (a, b), sha256(ids.encode())
        if node:
            yield row()

    kind = ends.schema["conv_id"].dataType.simpleString()
    order = ["a", "b", "conv_id"]
    lists = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        joined, f"a long, b long, first {kind}, ids string"
    )
    return lists.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(hashed, "a long, b long, ends_sha256 string")


def summed_in_shards(rows: DataFrame) -> DataFrame:
    """(a, b, n_leaves, saved): the rows' values summed over subtrees, one row per node and shard."""
    values = ["n_leaves", "saved"]
    totals = rows.groupBy("conv_id", "block").agg(*[F.sum(v).alias(f"all_{v}") for v in values], F.min("depth").alias("from"))
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    # Only conversations that span blocks have rows here: at most two per block.
    split = totals.withColumns({f"later_{v}": F.coalesce(F.sum(f"all_{v}").over(later), F.lit(0)) for v in values})
    split = split.withColumn("parts", F.count(F.lit(1)).over(Window.partitionBy("conv_id"))).filter("parts > 1").drop("parts")
    added = ["from", *[f"{kind}_{v}" for kind in ("all", "later") for v in values]]
    full = rows.join(F.broadcast(split), ["conv_id", "block"], "left").fillna(0, added)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            column = {name: batch.column(name).to_numpy() for name in batch.schema.names if name != "conv_id"}
            keys, parents = (np.stack([column[c] for c in pair], axis=1).view(np.uint64) for pair in (("a", "b"), ("pa", "pb")))
            own, every, after = (np.stack([column[p + v] for v in values], axis=1) for p in ("", "all_", "later_"))
            depth, block = column["depth"], column["block"]
            last = np.r_[(depth[1:] != depth[:-1] + 1) | (block[1:] != block[:-1]), True]
            continued = (column["from"] > 0) & (depth == column["from"])
            found, sums = subtree_sums(keys, parents, depth, own + after * last[:, None], continued, every + after)
            columns = [*found.view(np.int64).T, *sums.T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["a", "b", *values])

    wanted = full.select("block", "conv_id", "depth", "a", "b", "pa", "pb", *values, *added)
    return wanted.repartition("block").sortWithinPartitions("block", "conv_id", "depth").mapInArrow(
        run, "a long, b long, n_leaves long, saved long"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the rows (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first; equal numbers by a hash of role
    and text. A NULL role or text is empty. ``conversations`` lists (conv_id) the
    conversations, with or without turns; by default those that have turns. Rows
    without a conv_id belong to no conversation and are left out, as are turns
    of conversations that are not listed. Repeated rows are turns of their own.
    Without any conversation there is no node. Other columns are ignored.

    Columns: conv_id, the smallest conversation that begins so; depth, the number
    of turns; parent_conv_id, that of the node one turn shorter (NULL at the
    root); n_convs; n_children; n_leaves, the childless nodes at or below it;
    saved_tokens, the characters that a store of the subtree keeps once instead
    of once per conversation; ends_sha256, the digest of the comma-joined ids of
    the conversations that have no further turn.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).filter("conv_id IS NOT NULL")
    if conversations is None:
        listed = rows.select("conv_id").distinct()
    else:
        listed = conversations.select("conv_id").dropna().distinct()
        rows = rows.join(listed, "conv_id", "left_semi")
    path = written(paths(rows, listed), "paths")
    ends = path.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.a", "last.b")
    ends = written(ends, "path-ends")
    nodes = path.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in ("depth", "pa", "pb")]
    )
    stopped = ends.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_ends"))
    nodes = written(nodes.join(stopped, ["a", "b"], "left"), "nodes")

    childless = F.coalesce(F.col("n_ends") == F.col("n_convs"), F.lit(False)).cast("long")
    firsts = nodes.select("conv_id", "depth", childless.alias("n_leaves"))
    valued = path.join(firsts, ["conv_id", "depth"], "left").withColumn(
        "saved", F.when(F.col("n_leaves").isNull(), F.col("size")).otherwise(0)
    ).fillna(0, ["n_leaves"])
    children = nodes.filter("depth > 0").select(F.col("pa").alias("a"), F.col("pb").alias("b"), F.lit(1).cast("long").alias("n_children"))
    facts = nodes.drop("n_ends")
    for more in (children, written(summed_in_shards(valued), "subtree-sums"), id_digests(ends)):
        facts = facts.unionByName(more, allowMissingColumns=True)
    whole = written(
        facts.groupBy("a", "b").agg(
            *[F.max(c).alias(c) for c in ("conv_id", "n_convs", "depth", "pa", "pb", "ends_sha256")],
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved")],
        ),
        "trie",
    )

    parents = whole.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.lit(LARGE_PARENT) * whole.count()
    large = F.broadcast(parents.filter(F.col("n_children") > many).drop("n_children"))
    below = whole.filter("depth > 0")
    linked = below.join(large, ["pa", "pb"]).unionByName(
        below.join(large, ["pa", "pb"], "left_anti").join(parents.filter(F.col("n_children") <= many).drop("n_children"), ["pa", "pb"])
    )
    every = linked.unionByName(whole.filter("depth = 0"), allowMissingColumns=True)
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
