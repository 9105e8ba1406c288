"""The tree of shared beginnings against one built turn by turn, on small made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tierline.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn int, role string, text string, depth string, a string"


def conversations():
    """Made-up turns (conv_id, turn, role, text), many alike, with NULLs and a long conversation in two lengths."""
    draw = random.Random(5)
    for c in range(60):
        for t in range(draw.randrange(6)):
            yield c, t, draw.choice(["user", "assistant", None]) if t % 2 else "user", draw.choice(["hi", "", None, "ünï 😀"])
    for c in (100, 101, 102, 103):
        for t in range(300 + c // 102):
            yield c, t, "user", f"turn {t}"
    yield 104, 4, "user", "b"
    yield 104, None, "user", "a"


def plain_tree(turns, listed):
    told = defaultdict(list)
    for c, t, role, text in sorted(turns, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        told[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(listed):
        for d in range(len(told[c]) + 1):
            members[tuple(told[c][:d])].append(c)
    children, below = defaultdict(list), defaultdict(lambda: [0, 0])
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = below[node]
        below[node] = [leaves + (not children[node]), saved + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)]
        if node:
            children[node[:-1]].append(node)
            for k in (0, 1):
                below[node[:-1]][k] += below[node][k]
    for node, held in members.items():
        ends = ",".join(str(c) for c in held if len(told[c]) == len(node))
        yield (
            held[0], len(node), members[node[:-1]][0] if node else None, len(held), len(children[node]), *below[node],
            sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("partitions", ["1", "8", "37"])
def test_tree_equals_plain_version(spark, partitions):
    turns = list(conversations())
    listed = {r[0] for r in turns} | {500, 501}
    rows = spark.createDataFrame([(*r, "d", "a") for r in turns], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*listed, 500, None]], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(r) for r in pt.prefix_trie(rows, ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(found, key=str) == sorted(plain_tree(turns, listed), key=str)


def test_no_conversations_and_no_ids(spark):
    assert pt.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert pt.prefix_trie(spark.createDataFrame([(None, 1, "user", "x", "", "")], SCHEMA)).count() == 0


def test_perfect_hash_fills_all_slots_and_refuses_other_keys():
    keys = np.random.default_rng(1).integers(1 << 63, size=(5000, 2), dtype=np.uint64)
    table = pt.PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    assert (table.slots(keys[:, ::-1].copy()) == -1).all()
