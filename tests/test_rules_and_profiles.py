"""Cascades over several levels, keys alike but for case and accents, and value profiles from sketches."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.plans import plan_text
from tierline.operators.cascades import levels
from tierline.operators.integrity import Reference, collation_conflicts, foreign_key_orphans
from tierline.operators.profiling import column_summaries, merged_summaries, profile_estimates
from tierline.plans.platform_jobs import ALL_TABLES, change_with_children, table_profile_job
from tierline.plans.sales_jobs import bronze_order_lookup_job
from tierline.sources.tables import read_table

REFERENCES = [
    Reference("scenes", "scenes", ("movie", "by"), "movies", ("title", "director")),
    Reference("props", "props", ("movie", "by", "scene"), "scenes", ("movie", "by", "number")),
    Reference("owners", "props", ("owner",), "people", ("name",)),
]


def test_changes_reach_every_level_and_leave_no_orphan(spark, scratch_dir):
    """Made-up movies with scenes and props; one movie is rated and can't change."""
    tables = {
        "movies": spark.createDataFrame([(t, "d") for t in "abcdefg"], "title string, director string"),
        "scenes": spark.createDataFrame([(t, "d", n) for t in "abcdefg" for n in (1, 2)] + [("a", None, 1)], "movie string, by string, number int"),
        "props": spark.createDataFrame([(t, "d", 1, "ann") for t in "abcdefg"] * 2, "movie string, by string, scene int, owner string"),
        "people": spark.createDataFrame([("ann",)], "name string"),
    }
    wanted = [("a", None, None), ("b", "B", "d"), ("c", "d", "d"), ("e", "X", "d"), ("f", "X", "d"), ("g", "G", "d")]
    changes = spark.createDataFrame([(t, "d", n, d) for t, n, d in wanted], "title string, director string, new_title string, new_director string")
    ratings = spark.createDataFrame([("g", "d"), (None, "d")], "m string, d string")
    after = change_with_children(spark, scratch_dir, tables, REFERENCES, "movies", ["title", "director"], changes, [(ratings, ["m", "d"])])
    assert sorted(r.title for r in after["movies"].collect()) == sorted("Bcdefg")
    assert Counter((r.movie, r.owner) for r in after["props"].collect()) == Counter({(t, "ann"): 2 for t in "Bcdefg"})
    assert after["scenes"].filter("by IS NULL").count() == 1 and after["scenes"].count() == 13
    assert foreign_key_orphans({**tables, **after}, REFERENCES).isEmpty()
    refused = spark.read.parquet(f"{scratch_dir}/refused_changes")
    assert {(r.title, r.reason) for r in refused.collect()} == {("c", "taken"), ("e", "taken"), ("f", "taken"), ("g", "referenced")}


def test_references_in_a_circle_are_refused():
    with pytest.raises(ValueError):
        levels([Reference("x", "b", ("k",), "a", ("k",)), Reference("y", "c", ("k",), "b", ("k",)), Reference("z", "b", ("k",), "c", ("k",))], "a")


def test_keys_that_only_case_and_accents_tell_apart(spark):
    """Made-up names; blanks and punctuation count, repeats alone don't."""
    users = spark.createDataFrame([("José", 1), ("jose", 1), ("jose", 1), ("Jo se", 1), ("bo", 1), ("bo", 1), ("bo", 2), (None, 1)], "name string, day int")
    visits = spark.createDataFrame([("JOSE",), ("JOSE",), ("jose",), ("b o",), (None,)], "who string")
    found = collation_conflicts(
        {"users": users, "visits": visits}, {"users": ["name", "day"]}, [("users", "name")], [Reference("visitor", "visits", ("who",), "users", ("name",))]
    )
    assert {(r.rule, tuple(r.key), r.rows) for r in found.collect()} == {
        ("users", ("José", "1"), 1), ("users", ("jose", "1"), 2), ("users.name", ("José",), 1), ("users.name", ("jose",), 2), ("visitor", ("JOSE",), 2),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_estimates_lie_within_their_bounds(spark, data_root, folder):
    for name in ("ratings", "sales_raw", "movies", "contracts"):
        df = read_table(spark, os.path.join(data_root, folder), name)
        part = F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0
        two = column_summaries(df.filter(part), name).unionByName(column_summaries(df.filter(~part), name))
        for summaries in (column_summaries(df, name), merged_summaries(two)):
            found = {r.column_name: r for r in profile_estimates(summaries).collect()}
            assert list(found.keys() ^ set(df.columns)) == []
            for column, kind in df.dtypes:
                values = sorted(r[0] for r in df.select(column).dropna().collect())
                r, n, held = found[column], len(values), Counter(values)
                assert abs(r.distinct_values - len(held)) <= max(1, 0.1 * len(held))
                assert (r.frequent is not None) == (kind == "string")
                if kind == "string":
                    listed = {i.value: i.rows for i in r.frequent}
                    assert {v for v, c in held.items() if c > 0.01 * n} <= listed.keys()
                    assert all(held[v] >= 0.005 * n and abs(held[v] - c) <= 0.005 * n for v, c in listed.items())
                elif r.median is not None:
                    numbers = [float(v) for v in values]
                    low = sum(v < r.median for v in numbers)
                    assert r.median in numbers and low - max(1, 0.01 * n) <= n / 2 <= low + numbers.count(r.median) + max(1, 0.01 * n)


def test_columns_without_values(spark):
    empty = spark.createDataFrame([(None, None, float("nan"))], "t string, n int, f double")
    found = {r.column_name: tuple(r)[2:] for r in profile_estimates(column_summaries(empty, "x")).collect()}
    assert found == {"t": (0, None, []), "n": (0, None, None), "f": (0, None, None)}


def test_table_profile_rows(spark, sf_small):
    found = {(r.table_name, r.position): (r.column_name, r.data_type, r.row_count) for r in table_profile_job(spark, sf_small).collect()}
    want = {}
    for name in ALL_TABLES:
        df = read_table(spark, sf_small, name)
        rows = df.count()
        want |= {(name, k): (column, kind, rows) for k, (column, kind) in enumerate(df.dtypes, 1)}
    assert found == want


def test_order_lookup_returns_every_line_of_the_late_orders(spark, sf_small):
    raw, late = read_table(spark, sf_small, "sales_raw").collect(), read_table(spark, sf_small, "late_sales").collect()
    known, asked = {r.order_id for r in raw}, {r.order_id for r in late} - {None}
    want = Counter((r.order_id, r.product, r.purchase_address) for r in raw if r.order_id in asked)
    want += Counter((r.order_id, r.product, r.purchase_address) for r in late if r.order_id in asked - known)
    assert Counter((r.order_id, r.product, r.purchase_address) for r in bronze_order_lookup_job(spark, sf_small).collect()) == want


def test_alike_texts_are_dealt_out_before_they_are_sorted(spark):
    users = spark.createDataFrame([("Ana",), ("aná",), ("ben",)], "nickname string")
    found = collation_conflicts({"users": users}, keys={"users": ["nickname"]}, unique=[], references=[])
    first_sort = plan_text(found, "simple").rsplit("SortAggregate", 1)[1].split("HashAggregate", 1)[0]
    assert "REPARTITION_BY_COL" in first_sort
    assert {tuple(r.key) for r in found.collect()} == {("Ana",), ("aná",)}
