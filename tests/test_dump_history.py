"""States of rows over successive dumps: random dumps against plain Python, and repeated runs."""

from __future__ import annotations

import random

import pytest

from tierline.operators.dump_history import dump_states, take_in_dump
from tierline.sources.versioned import VersionedTable

# Made-up rows for the test.
ROWS = [("ana", "a@x.org"), ("ana", None), ("bo", "b@x.org"), ("bo", "B@x.org"), (None, None)]


def test_runs_equal_plain_python_and_each_dump_can_be_read_back(spark, scratch_dir):
    chosen = random.Random(5)
    dumps = [[r for r in ROWS * 2 if chosen.random() < 0.4] for _ in range(5)] + [[]]
    history = VersionedTable(spark, f"{scratch_dir}/history")
    for number, rows in enumerate(dumps, 1):
        assert take_in_dump(history, spark.createDataFrame(rows, "name string, email string"), number) == number - 1
    found = [tuple(r) for r in dump_states(history).collect()]

    want = []
    for row in ROWS:
        held = [n for n, rows in enumerate(dumps, 1) if row in rows]
        for first in (n for n in held if n - 1 not in held):
            last = next(n for n in range(first, len(dumps) + 1) if n + 1 not in held)
            want.append((*row, first, None if last == len(dumps) else last))
    assert sorted(found, key=repr) == sorted(want, key=repr)
    for number, rows in enumerate(dumps, 1):
        assert {r[:2] for r in found if r[2] <= number and (r[3] is None or number <= r[3])} == set(rows)


def test_a_dump_taken_in_twice_changes_nothing_and_none_may_be_left_out(spark, scratch_dir):
    history = VersionedTable(spark, f"{scratch_dir}/history")
    dump = spark.createDataFrame(ROWS, "name string, email string")
    take_in_dump(history, dump, 1)
    assert take_in_dump(VersionedTable(spark, history.path), dump, 1) == 0
    assert history.latest_version() == 0 and dump_states(history).count() == len(ROWS)
    with pytest.raises(ValueError, match="cannot follow"):
        take_in_dump(history, dump, 3)
