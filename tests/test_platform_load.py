"""The whole load of the platform tables: its counts against plain Python, and its rules on what was loaded."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tierline.operators import integrity
from tierline.operators.platform import latest_ratings
from tierline.plans.platform_load import TARGETS, load_platform, platform_database_load_job
from tierline.sources.tables import read_table
from tierline.sources.versioned import VersionedTable


def fits(row, rules):
    for rule in rules:
        value = row[rule.name]
        if value is None:
            if rule.not_null:
                return False
        elif (rule.max_length and len(value) > rule.max_length) or (rule.integer_digits and abs(value) >= 10**rule.integer_digits):
            return False
    return True


def plain_counts(given):
    """The five counts of every table, row by row."""
    loaded = {}
    for name, rules in TARGETS.items():
        rows = [r.asDict() for r in given[name].collect()]
        fitting = Counter(tuple(r.values()) for r in rows if fits(r, rules))
        columns = given[name].columns
        distinct = [dict(zip(columns, values)) for values in fitting]
        refused = set()
        for keys in (integrity.PRIMARY_KEYS[name], *([c] for t, c in integrity.UNIQUE_RULES if t == name)):
            held = Counter(tuple(r[k] for k in keys) for r in distinct)
            refused |= {k for k, r in enumerate(distinct) if held[tuple(r[c] for c in keys)] > 1}
        orphans = set()
        for reference in (r for r in integrity.REFERENCES if r.child == name):
            parents = {tuple(r[c] for c in reference.parent_columns) for r in loaded[reference.parent]}
            for k, r in enumerate(distinct):
                key = tuple(r[c] for c in reference.child_columns)
                if None not in key and key not in parents:
                    orphans.add(k)
        orphans -= refused
        loaded[name] = [r for k, r in enumerate(distinct) if k not in refused | orphans]
        repeats = sum(fitting.values()) - len(distinct)
        yield name, len(rows), len(rows) - sum(fitting.values()), repeats, len(refused), len(orphans), len(loaded[name])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_equal_plain_python_and_all_rules_hold(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    given = {name: read_table(spark, data_dir, name) for name in TARGETS}
    given["ratings"] = latest_ratings(given["ratings"])
    found = {tuple(r) for r in platform_database_load_job(spark, data_dir, scratch_dir).collect()}
    assert found == set(plain_counts(given))

    loaded = {name: VersionedTable(spark, f"{scratch_dir}/{name}").read() for name in TARGETS}
    for check in (integrity.primary_key_violations, integrity.unique_violations, integrity.not_null_violations, integrity.foreign_key_orphans):
        assert check(loaded).isEmpty()
    rejects = VersionedTable(spark, f"{scratch_dir}/rejects").read()
    assert rejects.groupBy().sum("copies").first()[0] == sum(sum(r[2:6]) for r in found)


def test_a_second_load_replaces_the_first(spark, sf_small, scratch_dir):
    given = {name: read_table(spark, sf_small, name) for name in TARGETS}
    load_platform(spark, given, scratch_dir)
    empty = {name: df.limit(0) for name, df in given.items()}
    assert {tuple(r)[1:] for r in load_platform(spark, empty, scratch_dir).collect()} == {(0, 0, 0, 0, 0, 0)}
    users = VersionedTable(spark, f"{scratch_dir}/users")
    assert users.read().isEmpty() and not users.read(0).isEmpty()
