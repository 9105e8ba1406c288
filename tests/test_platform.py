"""Platform jobs without exact SQL: brute-force, bounds and laws on built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

from decimal import Decimal as Dec

from pyspark.sql import functions as F

from tierline.operators import integrity, platform
from tierline.operators.graph import connected_components, star_edges
from tierline.plans import platform_jobs as pj
from tierline.sources.tables import read_table

D = dt.date


def test_overlapping_contracts_against_brute_force(spark):
    rows = [
        ("u1", "PLAN-A", D(2020, 1, 1), D(2020, 12, 31)),
        ("u1", "PLAN-B", D(2020, 12, 31), None),
        ("u1", "PLAN-A", D(2021, 6, 1), D(2021, 6, 1)),
        ("u1", "PLAN-C", D(2019, 1, 1), D(2018, 1, 1)),  # ends before it starts: ignored
        ("u1", "PLAN-A", D(2020, 1, 1), D(2020, 12, 31)),  # exact repeat
        ("u2", "PLAN-A", D(2020, 1, 1), D(2020, 1, 31)),
        ("u2", "PLAN-A", D(2020, 2, 1), None),
        ("u2", "plan-a", D(2020, 1, 31), D(2020, 2, 1)),
        ("u3", "PLAN-A", D(2020, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "user_nickname string, contract_type string, start_date date, end_date date")
    got = sorted(map(tuple, platform.overlapping_contracts(df).collect()))

    far = D(9999, 12, 31)
    tuples = sorted({r for r in rows if r[3] is None or r[3] >= r[2]})
    expected = []
    for a, b in itertools.combinations(tuples, 2):
        if a[0] != b[0]:
            continue
        if a[2] <= (b[3] or far) and b[2] <= (a[3] or far):
            ka, kb = (a[1], a[2], a[3] is None, a[3] or far), (b[1], b[2], b[3] is None, b[3] or far)
            x, y = (a, b) if ka < kb else (b, a)
            expected.append((x[0], x[1], x[2], x[3], y[1], y[2], y[3]))
    assert got == sorted(expected)


def test_latest_ratings_ordering_with_nulls(spark):
    # Made-up ratings and comments for the test.
    rows = [
        ("tx1", "u", "T", "D", Dec("5.0"), "b", D(2024, 1, 1)),
        ("tx1", "u", "T", "D", Dec("7.0"), "a", D(2024, 1, 1)),
        ("tx1", "u", "T", "D", None, "z", D(2024, 1, 1)),
        ("tx1", "u", "T", "D", Dec("9.5"), "c", None),
        ("tx2", "u", None, None, Dec("3.0"), None, D(2024, 1, 1)),
        ("tx2", "u", None, None, Dec("3.0"), "x", D(2024, 1, 1)),
        ("tx3", "u", "T", "D", None, None, None),
        ("tx3", "u", "T", "D", None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "imdb_id string, user_nickname string, movie_title string, movie_director string, "
        "rating decimal(3,1), comment string, rating_date date",
    )
    got = {r.imdb_id: (r.rating, r.comment) for r in platform.latest_ratings(df).collect()}
    assert float(got["tx1"][0]) == 7.0 and got["tx1"][1] == "a"
    assert got["tx2"][1] == "x"
    assert got["tx3"] == (None, None)
    summary = {r.imdb_id: r for r in platform.movie_rating_summary(platform.latest_ratings(df)).collect()}
    assert summary["tx3"].ratings == 0 and summary["tx3"].mean_rating is None


def test_user_last_view_on_built_rows(spark):
    users = spark.createDataFrame([("a",), ("b",), ("c",)], "nickname string")
    views = spark.createDataFrame(
        [("a", "M1", "D1", D(2024, 1, 1)), ("a", "M1", "D1", D(2024, 1, 2)),
         ("a", "M2", None, D(2024, 1, 2)), ("a", "M2", None, D(2024, 1, 2)),
         ("a", "M3", "D3", None), ("b", "M1", "D1", None), ("z", "M1", "D1", D(2024, 5, 1))],
        "user_nickname string, movie_title string, movie_director string, view_date date",
    )
    got = {r.nickname: tuple(r)[1:] for r in platform.user_last_view(users, views).collect()}
    assert got == {"a": (D(2024, 1, 2), 2, 3), "b": (None, 0, 0), "c": (None, 0, 0)}


def test_approx_distinct_viewers_within_bound(spark, sf_medium):
    movies, views = read_table(spark, sf_medium, "movies"), read_table(spark, sf_medium, "movie_views")
    est = {(r.title, r.director): r.est_viewers for r in platform.approx_distinct_viewers(movies, views).collect()}
    exact = {
        (r.title, r.director): r.viewers
        for r in platform.movie_view_counts(movies, views).filter("viewers > 0").collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_line_amount_quantiles_rank_bound(spark, sf_medium):
    from tierline.plans.sales_jobs import line_amount_quantiles_job, silver_plan

    got = {r.year: r for r in line_amount_quantiles_job(spark, sf_medium).collect()}
    silver = silver_plan(spark, sf_medium).filter("year IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL")
    amounts = silver.select("year", (F.col("quantity") * F.col("price")).cast("double").alias("a")).collect()
    by_year: dict[int, list[float]] = {}
    for r in amounts:
        by_year.setdefault(r.year, []).append(r.a)
    assert got.keys() == by_year.keys()
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].lines == n
        for q, v in [(0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not an amount of {year}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_rating_model_beats_the_mean(spark, data_root):
    row = pj.rating_model_quality_job(spark, os.path.join(data_root, "sf0.1")).first()
    assert row.train_rows + row.test_rows >= 10000
    assert 0.05 < row.test_rows / (row.train_rows + row.test_rows) < 0.15
    assert row.rmse_model < row.rmse_baseline


def _union_find_clusters(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


def test_shared_account_clusters_against_union_find(spark, sf_medium):
    got = {r.nickname: (r.cluster_id, r.cluster_size) for r in pj.shared_account_clusters_job(spark, sf_medium).collect()}
    users = read_table(spark, sf_medium, "users").collect()
    names = {u.nickname for u in users}
    members = {}
    for u in users:
        if u.email is not None:
            members.setdefault(("email", u.email.strip(" ").lower()), set()).add(u.nickname)
    for t in ("profiles", "contracts"):
        for r in read_table(spark, sf_medium, t).select("user_nickname", "dni").collect():
            if r.dni is not None and r.user_nickname in names:
                members.setdefault(("dni", r.dni), set()).add(r.user_nickname)
    links = [(m, min(g)) for g in members.values() for m in g]
    assert got == _union_find_clusters(links)


def test_connected_components_on_a_chain(spark):
    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(30)], "src string, dst string")
    comps = {r.node: r.component for r in connected_components(edges).collect()}
    assert set(comps.values()) == {"n00"} and len(comps) == 31


def test_connected_components_on_a_long_chain_whose_smallest_id_is_at_the_end(spark):
    n = 300
    edges = spark.createDataFrame([(0, n)] + [(k + 1, k) for k in range(1, n)], "src long, dst long")
    found = connected_components(edges)
    assert {r.component for r in found.collect()} == {0} and found.count() == n + 1
    assert int(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 10**12


def test_star_edges_link_a_group_without_pairs(spark):
    members = spark.createDataFrame([("g", f"m{i}") for i in range(50)], "group string, node string")
    assert star_edges(members, "group", "node").count() == 49


def test_case_insensitive_conflicts_on_built_rows(spark):
    # Made-up nicknames and emails for the test.
    users = spark.createDataFrame(
        [("José", "a@x.org"), ("jose", " A@x.org"), ("JOSE", "a@x.org"), ("ana", "b@x.org"),
         ("Ana2", "b@x.org"), ("solo", None)],
        "nickname string, email string",
    )
    got = {(r.kind, r.value_norm): (list(r.members), r.n) for r in integrity.case_insensitive_conflicts(users).collect()}
    assert got[("nickname", "jose")] == (["JOSE", "José", "jose"], 3)
    assert got[("email", "a@x.org")] == (["JOSE", "José", "jose"], 3)
    assert ("email", "b@x.org") not in got


def test_cascade_delete_leaves_no_orphans(spark, sf_medium):
    report = {r.table_name: (r.rows_before, r.rows_after) for r in pj.cascade_delete_users_job(spark, sf_medium).collect()}
    users = read_table(spark, sf_medium, "users")
    no_date = users.filter("registration_date IS NULL").select("nickname")
    blocked = integrity.referencing_rows(
        no_date, {"v": read_table(spark, sf_medium, "movie_views"), "r": read_table(spark, sf_medium, "ratings")}
    ).select("user_nickname").distinct().count()
    deletable = no_date.count() - blocked
    assert report["users"] == (users.count(), users.count() - deletable)
    assert report["profiles"][0] == read_table(spark, sf_medium, "profiles").count()
    assert report["profiles"][1] <= report["profiles"][0]


def test_rename_cascade_rewrites_children(spark):
    users = spark.createDataFrame([("x" * 55,), ("short",), ("y" * 60,), ("y" * 50,)], "nickname string")
    profiles = spark.createDataFrame([("x" * 55, "1"), ("short", "2")], "user_nickname string, dni string")
    mapping = spark.createDataFrame([("x" * 55, "x" * 50)], "old string, new string")
    renamed = integrity.rename_keys(profiles, mapping, "user_nickname")
    assert sorted(r.user_nickname for r in renamed.collect()) == sorted(["x" * 50, "short"])
    assert users.count() == 4


def test_typed_load_splits_rows(spark):
    # Made-up accounts and passwords for the test.
    df = spark.createDataFrame(
        [("ok", "p", "e", D(2020, 1, 1)), ("n" * 51, None, "e", None), ("fine", "p", "e" * 101, D(2020, 1, 1))],
        "nickname string, password string, email string, registration_date date",
    )
    accepted, rejected = integrity.split_by_type(df, integrity.USERS_TARGET)
    assert [r.nickname for r in accepted.collect()] == ["ok"]
    got = {r.nickname[:4]: list(r.reasons) for r in rejected.collect()}
    assert got == {"nnnn": ["nickname:length", "password:null", "registration_date:null"], "fine": ["email:length"]}


def _brute_force_overlaps(rows):
    far = D(9999, 12, 31)
    tuples = sorted({r for r in rows if r[3] is None or r[3] >= r[2]}, key=repr)
    out = []
    for a, b in itertools.combinations(tuples, 2):
        if a[0] == b[0] and a[2] <= (b[3] or far) and b[2] <= (a[3] or far):
            ka, kb = (a[1], a[2], a[3] is None, a[3] or far), (b[1], b[2], b[3] is None, b[3] or far)
            x, y = (a, b) if ka < kb else (b, a)
            out.append((x[0], x[1], x[2], x[3], y[1], y[2], y[3]))
    return sorted(out, key=repr)


def test_overlaps_of_one_very_active_user(spark):
    import random

    rng = random.Random(5)
    rows = []
    for _ in range(400):
        start = D(2020, 1, 1) + dt.timedelta(days=rng.randrange(0, 900))
        end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randrange(-3, 60))
        rows.append(("hot", rng.choice(["PLAN-A", "PLAN-B", "plan-b"]), start, end))
    rows += [("calm", "PLAN-A", D(2021, 1, 1), D(2021, 1, 1)), ("calm", "PLAN-B", D(2021, 1, 1), None)]
    df = spark.createDataFrame(rows, "user_nickname string, contract_type string, start_date date, end_date date")
    got = sorted(map(tuple, platform.overlapping_contracts(df).collect()), key=repr)
    assert got == _brute_force_overlaps(rows)


def test_cascade_rename_job_applies_only_free_mappings(spark, scratch_dir):
    # Made-up platform tables for the test.
    a, b, c, d, e = "a" * 55, "b" * 60, "c" * 51, "d" * 51, "d" * 52
    tables = {
        "users": ([(a, D(2020, 1, 1)), (b, D(2020, 1, 1)), (c, D(2020, 1, 1)), ("c" * 50, D(2020, 1, 1)),
                   (d, D(2020, 1, 1)), (e, D(2020, 1, 1))],
                  "nickname string, registration_date date"),
        "profiles": ([(a, "1"), (b, "2")], "user_nickname string, dni string"),
        "contracts": ([(b, "PLAN-A"), (b, "PLAN-B"), ("other", "PLAN-A")], "user_nickname string, contract_type string"),
        "movie_views": ([(a, "M", "D", D(2024, 1, 1))],
                        "user_nickname string, movie_title string, movie_director string, view_date date"),
        "ratings": ([], "imdb_id string, user_nickname string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    got = sorted(map(tuple, pj.cascade_rename_users_job(spark, scratch_dir).collect()))
    assert got == [("contracts", b, b[:50], 2), ("profiles", b, b[:50], 1), ("users", b, b[:50], 1)]


def test_delete_cascade_leaves_no_orphans(spark):
    # Made-up users and child rows for the test.
    users = spark.createDataFrame([("a",), ("b",), ("c",)], "nickname string")
    profiles = spark.createDataFrame([("a", "1"), ("b", "2"), ("zz", "3")], "user_nickname string, dni string")
    contracts = spark.createDataFrame([("a", "P"), ("a", "P"), ("c", "Q")], "user_nickname string, contract_type string")
    deleted = spark.createDataFrame([("a",), ("x",)], "nickname string")
    out = integrity.delete_cascade(deleted, users, {"profiles": profiles, "contracts": contracts})
    assert sorted(r.nickname for r in out["__parent__"].collect()) == ["b", "c"]
    assert sorted(r.user_nickname for r in out["profiles"].collect()) == ["b", "zz"]
    assert sorted(r.user_nickname for r in out["contracts"].collect()) == ["c"]


def test_accepted_ratings_have_the_target_type(spark):
    rows = spark.sql("SELECT 'tx1' imdb_id, 'ann' user_nickname, 't' movie_title, 'd' movie_director, "
                     "CAST(r AS decimal(3,1)) rating, '' comment, DATE'2024-01-01' rating_date FROM VALUES (9.5), (10.0), (NULL) v(r)")
    accepted, rejected = integrity.split_by_type(rows, integrity.RATINGS_TARGET)
    assert accepted.schema["rating"].dataType.simpleString() == "decimal(2,1)"
    assert sorted(str(r.rating) for r in accepted.collect()) == ["9.5", "None"]
    assert [(str(r.rating), r.reasons) for r in rejected.collect()] == [("10.0", ["rating:precision"])]


def test_codes_are_renamed_only_to_free_ones(spark):
    plans = spark.createDataFrame([(c,) for c in ("A", "B", "C", "D", "E")], "code string")
    renames = {"A": "B", "C": "X", "D": "X", "E": "Y", "missing": "Z"}
    deleted, applied, refused = integrity.code_changes(plans, "code", ["B", "gone"], renames)
    assert (deleted, applied, refused) == (["B"], {"E": "Y"}, {"A": "B", "C": "X", "D": "X"})
    after = integrity.change_codes(plans, "code", deleted, applied)
    assert sorted(r.code for r in after.collect()) == ["A", "C", "D", "Y"]
    assert integrity.change_codes(plans, "code", [], {}).count() == 5


def test_reference_counts_ignore_partly_null_references(spark):
    movies = spark.createDataFrame([("t", "d"), ("t", "other")], "title string, director string")
    views = spark.createDataFrame([("t", "d"), ("t", "d"), ("t", None)], "movie_title string, movie_director string")
    counted = integrity.reference_counts(movies, ["title", "director"], {"views": (views, ["movie_title", "movie_director"])})
    assert {(r.director, r.views) for r in counted.collect()} == {("d", 2), ("other", 0)}
