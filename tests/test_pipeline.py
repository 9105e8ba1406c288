"""Laws of the sales lake: restart, correction, repetition, incremental refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierline.operators import sales as ops
from tierline.operators.changes import cast_to_target, compare_reports, row_changes, rows_missing_from
from tierline.plans.sales_pipeline import (
    SalesLake,
    bronze_rows,
    build_silver,
    ingest_bronze,
    late_bronze_rows,
    merge_late,
    propagate_late,
    refresh_gold_incrementally,
    refresh_silver_incrementally,
    rows_labelled,
    run_correction,
    run_first_load,
    undo_correction,
)
from tierline.plans.sales_jobs import versions_cleanup_job
from tierline.sources.tables import from_records, read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def rows(df, drop=("ingestion_time",)):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark, sf_small):
    return read_table(spark, sf_small, "sales_raw")


@pytest.fixture(scope="module")
def late(spark, sf_small):
    return read_table(spark, sf_small, "late_sales")


def test_restart_reuses_committed_steps(spark, scratch_dir, raw):
    lake = SalesLake(spark, scratch_dir)
    first = run_first_load(lake, raw, T0, run_id="run-a")
    again = run_first_load(lake, raw, T1, run_id="run-a")
    assert first == again
    assert lake.bronze.latest_version() == 0


def test_stop_after_silver_then_restart_equals_one_run(spark, scratch_dir, raw):
    whole = SalesLake(spark, os.path.join(scratch_dir, "whole"))
    run_first_load(whole, raw, T0, run_id="w")
    stopped = SalesLake(spark, os.path.join(scratch_dir, "stopped"))
    bv = ingest_bronze(stopped, raw, T0, run_id="s")
    build_silver(stopped, bv, run_id="s")
    run_first_load(stopped, raw, T0, run_id="s")
    assert rows(stopped.silver.read()) == rows(whole.silver.read())
    assert rows(stopped.gold_monthly.read()) == rows(whole.gold_monthly.read())
    assert rows(stopped.gold_cities.read()) == rows(whole.gold_cities.read())
    assert stopped.silver.latest_version() == 0


def test_merge_inserts_only_unknown_orders(spark, scratch_dir, raw, late):
    lake = SalesLake(spark, scratch_dir)
    ingest_bronze(lake, raw, T0)
    v = merge_late(lake, late, T1)
    inserted = lake.bronze.read_appended(v - 1, v)
    known = {r.order_id for r in raw.select("order_id").dropna().distinct().collect()}
    late_rows = late.collect()
    expected = [r for r in late_rows if r.order_id is None or r.order_id not in known]
    assert inserted.count() == len(expected)
    assert inserted.filter(F.col("order_id").isin(list(known))).count() == 0
    assert {r.source_system for r in inserted.collect()} == {"libro oculto 2019"}
    # Repeating the merge adds only the rows with a NULL order id again.
    v2 = merge_late(lake, late, T1)
    again = lake.bronze.read_appended(v2 - 1, v2)
    assert again.count() == sum(1 for r in late_rows if r.order_id is None)


def test_late_numbers_become_text(spark, scratch_dir):
    # Made-up sales lines for the test.
    lake = SalesLake(spark, scratch_dir)
    raw = spark.createDataFrame(
        [("1", "Lamp", "1", "2.00", "01/05/19 09:00", "1 A St, Reno, NV 1", "f.csv")],
        ", ".join(f"{c} string" for c in ops.RAW_COLUMNS),
    )
    ingest_bronze(lake, raw, T0)
    late = from_records(
        spark,
        [("9", "Desk", 2, 12.49, "2019-07-15 12:00:00", "5 B Ave, Reno, NV 2"),
         ("9", "Lamp", 1, 532.0, "2019-07-15 12:00:00", "5 B Ave, Reno, NV 2"),
         ("1", "Desk", 3, 1.0, "2019-07-15 12:00:00", "5 B Ave, Reno, NV 2")],
        "order_id string, product string, quantity_ordered bigint, price_each double, "
        "order_date string, purchase_address string",
    )
    v = merge_late(lake, late, T1)
    got = sorted((r.order_id, r.quantity_ordered, r.price_each, r.source_file)
                 for r in lake.bronze.read_appended(v - 1, v).collect())
    assert got == [("9", "1", "532.0", None), ("9", "2", "12.49", None)]


def test_rows_missing_from_keeps_null_and_repeated_keys(spark):
    src = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    tgt = spark.createDataFrame([("a",), (None,)], "k string")
    assert sorted(r.v for r in rows_missing_from(src, tgt, ["k"]).collect()) == [2, 3, 4, 5]


def test_correction_equals_one_full_load(spark, scratch_dir, raw, late):
    lake = SalesLake(spark, os.path.join(scratch_dir, "corrected"))
    run_first_load(lake, raw, T0)
    run_correction(lake, late, T1)
    # The same rows loaded at once: first load plus the inserted late rows.
    inserted = lake.bronze.read_appended(0)
    silver_once = ops.clean_sales(lake.bronze.read(0).unionByName(inserted))
    assert rows(ops.monthly_revenue(silver_once)) == rows(lake.gold_monthly.read())
    assert rows(ops.top_cities(silver_once)) == rows(lake.gold_cities.read())
    assert spark.table(lake.monthly_table_name).count() == lake.gold_monthly.read().count()


def test_correction_run_twice_gives_the_same_silver_and_gold(spark, scratch_dir, raw, late):
    lake = SalesLake(spark, scratch_dir)
    run_first_load(lake, raw, T0)
    run_correction(lake, late, T1)
    silver_once, gold_once = rows(lake.silver.read()), rows(lake.gold_monthly.read())
    history_len = len(lake.silver.history().collect())
    run_correction(lake, late, T1)
    assert rows(lake.silver.read()) == silver_once
    assert rows(lake.gold_monthly.read()) == gold_once
    assert len(lake.silver.history().collect()) == history_len + 1


def test_propagation_can_be_repeated(spark, scratch_dir, raw, late):
    lake = SalesLake(spark, scratch_dir)
    run_first_load(lake, raw, T0)
    merge_late(lake, late, T1)
    propagate_late(lake)
    once = rows(lake.silver.read())
    propagate_late(lake)
    assert rows(lake.silver.read()) == once


def test_incremental_refresh_equals_full_clean(spark, scratch_dir, raw, late):
    lake = SalesLake(spark, scratch_dir)
    ingest_bronze(lake, raw, T0)
    refresh_silver_incrementally(lake)
    merge_late(lake, late, T1)
    refresh_silver_incrementally(lake)
    refresh_silver_incrementally(lake)
    assert rows(lake.silver.read()) == rows(ops.clean_sales(lake.bronze.read()))


def test_compare_reports_matches_null_keys(spark):
    b = spark.createDataFrame([(None, 5), ("x", 1)], "city string, units bigint")
    a = spark.createDataFrame([(None, 7), ("y", 2)], "city string, units bigint")
    got = sorted(map(tuple, compare_reports(b, a, ["city"], "units", "ub", "ua").collect()), key=repr)
    assert got == sorted([(None, 5, 7, 2), ("x", 1, None, None), ("y", None, 2, None)], key=repr)


def test_gold_history_lists_both_reports(spark, sf_small):
    from tierline.plans.sales_jobs import gold_history_job

    rows = gold_history_job(spark, sf_small).collect()
    assert [r.version for r in rows] == [1, 0]
    assert [r.operation for r in rows] == ["WRITE", "WRITE"]
    assert all(r.rows_written <= 12 for r in rows)
    assert rows[0].committed_at >= rows[1].committed_at


@pytest.mark.parametrize("stop_after", ["bronze", "silver", "monthly_gold"])
def test_restart_after_any_step_equals_one_run(spark, scratch_dir, raw, stop_after):
    from tierline.operators.sales import monthly_revenue

    whole = SalesLake(spark, os.path.join(scratch_dir, "whole"))
    run_first_load(whole, raw, T0, run_id="w")
    stopped = SalesLake(spark, os.path.join(scratch_dir, "stopped"))
    bv = ingest_bronze(stopped, raw, T0, run_id="s")
    if stop_after in ("silver", "monthly_gold"):
        sv = build_silver(stopped, bv, run_id="s")
    if stop_after == "monthly_gold":
        stopped.gold_monthly.overwrite(
            monthly_revenue(stopped.silver.read(sv)), parameters={"run": "s", "step": "gold"}
        )
    run_first_load(stopped, raw, T1, run_id="s")
    for layer in ("bronze", "silver", "gold_monthly", "gold_cities"):
        assert rows(getattr(stopped, layer).read()) == rows(getattr(whole, layer).read()), layer
        assert getattr(stopped, layer).latest_version() == 0, layer


def test_merge_matches_plain_python_on_random_keys(spark):
    import random

    rng = random.Random(3)
    keys = ["a", "b", "c", "d", None]
    target = [(rng.choice(keys),) for _ in range(30)]
    source = [(rng.choice(keys), i) for i in range(40)]
    present = {k for (k,) in target if k is not None}
    expected = sorted(i for k, i in source if k is None or k not in present)
    src = spark.createDataFrame(source, "k string, i int")
    tgt = spark.createDataFrame(target, "k string")
    assert sorted(r.i for r in rows_missing_from(src, tgt, ["k"]).collect()) == expected


def sale(order_id, date="01/17/19 09:01", price="2.00"):
    """A made-up raw line of one order."""
    return (order_id, "Pen", "1", price, date, "1 Oak St, Eastmere, LR 30230", "Sales_January_2019.csv")


@pytest.mark.parametrize("steps", ["aclr", "acr", "aacr", "carcl", "larac"])
def test_silver_equals_cleaned_bronze_after_any_order_of_runs(spark, scratch_dir, raw, late, steps):
    """a: append raw lines, c: correction, l: the same correction again, r: incremental refresh."""
    lake = SalesLake(spark, scratch_dir)
    run_first_load(lake, from_records(spark, [sale("1"), sale("2")], raw.schema), T0)
    batch = from_records(spark, [("900", "Pen", 1, 2.0, "2019-03-01 10:00:00", "1 Oak Ave, Eastmere, LR 30230")], late.schema)
    for n, step in enumerate(steps):
        if step == "a":
            lake.bronze.append(bronze_rows(from_records(spark, [sale(f"a{n}")], raw.schema), T1))
        elif step == "r":
            refresh_silver_incrementally(lake)
        else:
            run_correction(lake, batch, T1)
    refresh_silver_incrementally(lake)
    want = ops.clean_sales(lake.bronze.read()).select(*lake.silver.read().columns)
    assert rows(lake.silver.read()) == rows(want)


def test_repeated_first_load_keeps_the_newest_report_under_the_name(spark, scratch_dir, raw, late):
    lake = SalesLake(spark, scratch_dir)
    run_first_load(lake, raw, T0, run_id="first")
    run_correction(lake, late, T1)
    run_first_load(lake, raw, T0, run_id="first")
    assert rows(spark.table(lake.monthly_table_name)) == rows(lake.gold_monthly.read())


def test_large_late_prices_keep_their_digits(spark, raw, late):
    batch = from_records(
        spark,
        [(str(p), "Pen", 1, p, "2019-03-01 10:00:00", "1 Oak Ave, Eastmere, LR 30230") for p in (12345678.5, 20000000.0, 532.0)],
        late.schema,
    )
    bronze = cast_to_target(late_bronze_rows(batch, T0), bronze_rows(raw, T0).schema)
    assert {r.price_each for r in bronze.collect()} == {"12345678.5", "20000000.0", "532.0"}
    assert ops.clean_sales(bronze).filter("price IS NULL").count() == 0


def test_values_with_a_line_break_at_the_end_are_not_numbers_or_dates(spark, raw):
    lines = from_records(spark, [sale("1", price="2.00\n"), sale("2", date="01/17/19 09:01\n"), sale("3")], raw.schema)
    found = {r.order_id: r for r in ops.clean_sales(bronze_rows(lines, T0)).collect()}
    assert found["1"].price is None and found["2"].year is None and found["3"].year == 2019


def gold(lake):
    return rows(lake.gold_monthly.read()), rows(lake.gold_cities.read())


def gold_of_silver(lake):
    silver = lake.silver.read()
    return rows(ops.monthly_revenue(silver)), rows(ops.top_cities(silver))


@pytest.mark.parametrize("steps", ["c", "cra", "ma", "mra", "caw", "caua"])
def test_undo_takes_out_the_batch_alone_and_can_be_corrected_again(spark, scratch_dir, raw, late, steps):
    """a: append raw lines, c: correction, m: merge into bronze only, r: refresh silver, u: undo, w: rewrite both layers."""
    lake = SalesLake(spark, scratch_dir)
    run_first_load(lake, from_records(spark, [sale("1"), sale("2")], raw.schema), T0)
    lines = [("900", "Pen", 1, 2.0, "2019-03-01 10:00:00", "1 Oak Ave, Eastmere, LR 30230"), ("900", "Desk", None, 9.0, "x", "y")]
    batch = from_records(spark, lines, late.schema)
    for n, step in enumerate(steps):
        if step == "a":
            lake.bronze.append(bronze_rows(from_records(spark, [sale(f"a{n}")], raw.schema), T1))
        elif step == "c":
            run_correction(lake, batch, T1)
        elif step == "m":
            merge_late(lake, batch, T1)
        elif step == "r":
            refresh_silver_incrementally(lake)
        elif step == "u":
            undo_correction(lake)
        else:
            lake.bronze.compact()
            refresh_silver_incrementally(lake)
    before = rows(lake.bronze.read())
    versions = undo_correction(lake)
    after = rows(lake.bronze.read())
    assert after == [r for r in before if "libro oculto 2019" not in r]
    assert rows(lake.bronze.read(versions["bronze"] - 1)) == before
    assert rows(lake.silver.read()) == rows(ops.clean_sales(lake.bronze.read()).select(*lake.silver.read().columns))
    assert gold(lake) == gold_of_silver(lake) and rows(spark.table(lake.monthly_table_name)) == gold(lake)[0]

    undo_correction(lake)
    refresh_silver_incrementally(lake)
    assert rows(lake.bronze.read()) == after and len(rows(lake.silver.read())) == len(after)
    run_correction(lake, batch, T1)
    want = ops.clean_sales(lake.bronze.read()).select(*lake.silver.read().columns)
    assert len(rows(want)) == len(after) + 1 and rows(lake.silver.read()) == rows(want)


def test_undo_goes_on_after_a_stop(spark, scratch_dir, raw, late, monkeypatch):
    lake = SalesLake(spark, scratch_dir)
    run_first_load(lake, raw, T0)
    once = rows(lake.silver.read())
    run_correction(lake, late, T1)
    with monkeypatch.context() as broken:
        broken.setattr(lake.silver, "drop_writes", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            undo_correction(lake, run_id="u")
    stopped = lake.bronze.latest_version()
    assert undo_correction(lake, run_id="u")["bronze"] == stopped
    assert rows(lake.silver.read()) == once and gold(lake) == gold_of_silver(lake)


@pytest.mark.parametrize("steps", ["ga", "gcg", "cguga", "gcwgu", "gg"])
def test_incremental_gold_equals_reports_over_silver(spark, scratch_dir, raw, late, steps):
    """a: append raw lines and refresh silver, c: merge and propagate, g: gold, u: undo, w: rewrite silver."""
    lake = SalesLake(spark, scratch_dir)
    build_silver(lake, ingest_bronze(lake, raw, T0))
    for n, step in enumerate(steps):
        if step == "a":
            lake.bronze.append(bronze_rows(from_records(spark, [sale(f"a{n}"), sale("b", price="?")], raw.schema), T1))
            refresh_silver_incrementally(lake)
        elif step == "c":
            propagate_late(lake, merge_late(lake, late, T1))
        elif step == "g":
            refresh_gold_incrementally(lake)
        elif step == "u":
            undo_correction(lake)
        else:
            lake.silver.compact()
    versions = refresh_gold_incrementally(lake)
    assert gold(lake) == gold_of_silver(lake)
    assert refresh_gold_incrementally(lake) == versions


def test_row_changes_turn_one_table_into_the_other(spark):
    """Made-up rows with repeats and NULLs."""
    before = [("a", 1), ("a", 1), ("a", None), (None, None), ("b", 2)]
    after = [("a", 1), ("a", None), ("a", None), ("c", 3), (None, None)]
    one, two = (spark.createDataFrame(r, "k string, n int") for r in (before, after))
    found = {(r.k, r.n): (r.copies_before, r.copies_after) for r in row_changes(one, two).collect()}
    assert found == {("a", 1): (2, 1), ("a", None): (1, 2), ("b", 2): (1, 0), ("c", 3): (0, 1)}
    assert row_changes(one, one).isEmpty()


def test_a_correction_reads_only_the_writes_of_its_batch(spark, scratch_dir, raw, late):
    lake = SalesLake(spark, scratch_dir)
    run_first_load(lake, raw, T0)
    versions = run_correction(lake, late, T1)
    for table in (lake.bronze, lake.silver):
        batch = rows_labelled(table, "libro oculto 2019")
        folders = {r[0].split("/write=v")[1].split("-")[0] for r in batch.select(F.input_file_name()).distinct().collect()}
        assert folders == {str(versions["bronze"])}
        assert rows(batch) == rows(table.read().filter("source_system = 'libro oculto 2019'"))


def test_cleanup_keeps_the_newest_bronze_version_whole(spark, sf_small):
    found = [tuple(r) for r in versions_cleanup_job(spark, sf_small).collect()]
    expected = ops.correction_audit(read_table(spark, sf_small, "late_sales"), read_table(spark, sf_small, "sales_raw"))
    rows = read_table(spark, sf_small, "sales_raw").count() + expected.filter("status <> 'skipped'").count()
    assert found == [(0, False, None), (1, False, None), (2, False, None), (3, True, rows)]
