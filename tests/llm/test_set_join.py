"""The shingle-set join against comparing every pair, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tierline.llm import set_join

SCHEMA = "doc_id long, text string, node string, tokens string, set_key string, id string"


def documents(spark, texts):
    """Documents with columns whose names the operator uses inside."""
    return spark.createDataFrame([(k, t, "n", "t", "s", "i") for k, t in enumerate(texts)], SCHEMA)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()


def plain_groups(texts, n, percent):
    """Smallest position reachable over links, from all pairs."""
    sets, part = [shingles(t, n) for t in texts], list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and part[a] != part[b]:
                part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    return part, [len(s) for s in sets]


def family(seed, copies, words=80):
    """Made-up copies of one text with up to a few words changed."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(500)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(draw.randrange(5)):
            text[draw.randrange(words)] = f"x{draw.randrange(500)}"
        yield " ".join(text)


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " \n\t ", "one", "One", "two words", "TWO  words", "漢字 😀 \x1f x  y", "a" * 5000]
    return [*odd, *family(1, 40), *family(2, 25), *family(3, 1, 6000), *family(3, 1, 6000), *odd]


def check(found, texts, n, percent):
    part, sizes = plain_groups(texts, n, percent)
    rows = {r.doc_id: r for r in found.collect()}
    assert {k: r.component_id for k, r in rows.items()} == dict(enumerate(part))
    assert all(r.n_shingles == sizes[k] and r.kept == (part[k] == k) for k, r in rows.items())


def test_groups_equal_all_pairs(spark, texts):
    check(set_join.similar_groups(documents(spark, texts), shingle=3, percent=85), texts, 3, 85)


def test_crowded_nodes_branch_and_keep_their_groups(spark, texts, monkeypatch):
    monkeypatch.setattr(set_join, "NODE_SETS", 12)
    check(set_join.similar_groups(documents(spark, texts), shingle=3, percent=85), texts, 3, 85)


def test_empty_table_and_null_ids(spark):
    assert set_join.similar_groups(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in set_join.similar_groups(rows).collect()}
    assert found == {(None, 2, 4, False), (4, 2, 4, True), (None, 0, None, False)}


def test_linked_sets_leave_out_pairs_already_connected():
    copies = [np.arange(20, dtype=np.uint64)] * 50
    assert len(list(set_join.linked_sets(copies, 85))) == 49
