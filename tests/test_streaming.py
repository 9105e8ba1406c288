"""Streams: results equal the batch computation, whatever the batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tierline.operators import platform
from tierline.plans.sales_jobs import silver_plan
from tierline.plans.sales_pipeline import SalesLake, ingest_bronze, late_bronze_rows
from tierline.operators.changes import cast_to_target, rows_missing_from
from tierline.sources.tables import read_table
from tierline.streaming import jobs as st


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one folder per arrival."""
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        p = os.path.join(folder, f"arrival{i}")
        piece.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(spark, source_dir, arrival):
    """Move one arrival's files into the folder the stream watches."""
    for name in os.listdir(arrival):
        if name.endswith(".parquet"):
            os.rename(os.path.join(arrival, name), os.path.join(source_dir, os.path.basename(arrival) + ".parquet"))


def _stream_of(spark, source_dir, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)


def test_monthly_revenue_stream_survives_restart(spark, scratch_dir, sf_small):
    raw = read_table(spark, sf_small, "sales_raw")
    staged = _split_into_files(raw, os.path.join(scratch_dir, "staged"), 3)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    root, ckpt = os.path.join(scratch_dir, "lake"), os.path.join(scratch_dir, "ckpt")
    _feed(spark, source, staged[0])
    st.stream_monthly_revenue(spark, _stream_of(spark, source, raw.schema), root, ckpt)
    for arrival in staged[1:]:
        _feed(spark, source, arrival)
    # A new run over the same checkpoint resumes where the first stopped.
    table = st.stream_monthly_revenue(spark, _stream_of(spark, source, raw.schema), root, ckpt)
    batch = (
        silver_plan(spark, sf_small).filter("year IS NOT NULL").groupBy("year", "month")
        .agg(F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("revenue"),
             F.count(F.lit(1)).alias("lines"))
    )
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, batch.collect()))


def test_daily_view_counts_ignore_late_repeats(spark, scratch_dir, sf_small):
    views = read_table(spark, sf_small, "movie_views")
    doubled = views.unionByName(views.limit(200))
    staged = _split_into_files(doubled, os.path.join(scratch_dir, "staged"), 3)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    for arrival in staged:
        _feed(spark, source, arrival)
    table = st.stream_daily_view_counts(
        spark, _stream_of(spark, source, views.schema), os.path.join(scratch_dir, "lake"),
        os.path.join(scratch_dir, "ckpt"),
    )
    expected = (
        views.filter("view_date IS NOT NULL").groupBy(*st.VIEW_KEYS)
        .agg(F.count_distinct("user_nickname").alias("views"))
    )
    got = st.current_daily_view_counts(table)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_current_ratings_stream_matches_batch(spark, scratch_dir, sf_small):
    ratings = read_table(spark, sf_small, "ratings")
    staged = _split_into_files(ratings, os.path.join(scratch_dir, "staged"), 4)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    root, ckpt = os.path.join(scratch_dir, "lake"), os.path.join(scratch_dir, "ckpt")
    for arrival in reversed(staged[:2]):
        _feed(spark, source, arrival)
    st.stream_current_ratings(spark, _stream_of(spark, source, ratings.schema), root, ckpt)
    for arrival in staged[2:]:
        _feed(spark, source, arrival)
    table = st.stream_current_ratings(spark, _stream_of(spark, source, ratings.schema), root, ckpt)
    got = platform.movie_rating_summary(st.current_ratings(table))
    expected = platform.movie_rating_summary(platform.latest_ratings(ratings))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_late_merge_stream_inserts_each_row_once(spark, scratch_dir, sf_small):
    raw, late = read_table(spark, sf_small, "sales_raw"), read_table(spark, sf_small, "late_sales")
    lake = SalesLake(spark, os.path.join(scratch_dir, "lake"))
    first = ingest_bronze(lake, raw)
    staged = _split_into_files(late, os.path.join(scratch_dir, "staged"), 3)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    ckpt = os.path.join(scratch_dir, "ckpt")
    _feed(spark, source, staged[0])
    st.stream_late_sales_merge(spark, _stream_of(spark, source, late.schema), lake, first, ckpt)
    for arrival in staged[1:]:
        _feed(spark, source, arrival)
    st.stream_late_sales_merge(spark, _stream_of(spark, source, late.schema), lake, first, ckpt)
    st.stream_late_sales_merge(spark, _stream_of(spark, source, late.schema), lake, first, ckpt)
    inserted = lake.bronze.read_appended(first).drop("ingestion_time")
    target = lake.bronze.read(first)
    as_bronze = cast_to_target(late_bronze_rows(late, None), target.schema)
    expected = rows_missing_from(as_bronze, target, ["order_id"]).drop("ingestion_time")
    assert sorted(map(tuple, inserted.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_replayed_batch_writes_nothing(spark, scratch_dir):
    table_root = os.path.join(scratch_dir, "t")
    from tierline.sources.versioned import VersionedTable

    table = VersionedTable(spark, table_root)
    write = st._idempotent_append(table, "stream-a")
    batch = spark.createDataFrame([(1,)], "x int")
    write(batch, 0)
    write(batch, 0)
    write(batch, 1)
    assert table.read().count() == 2


CSV_HEADER = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address\n"


def test_csv_stream_lands_each_line_once_across_restarts(spark, scratch_dir):
    # Made-up monthly sales files for the test.
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)

    def drop_file(name, lines):
        tmp = os.path.join(scratch_dir, name)
        with open(tmp, "w") as f:
            f.write(CSV_HEADER + "".join(lines))
        os.rename(tmp, os.path.join(incoming, name))

    drop_file("Sales_2019_01_1.csv", ['1,Lamp,2,10.50,01/05/19 09:00,"1 Oak St, Reno, NV 89501"\n', ",,,,,\n"])
    drop_file("Sales_2019_01_2.csv", ['2,Desk,1,200,01/10/19 13:30,"2 Elm St, Salem, OR 97301"\n'])
    lake = SalesLake(spark, os.path.join(scratch_dir, "lake"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    st.stream_sales_files_to_bronze(spark, incoming, lake, ckpt, files_per_batch=1)
    drop_file("Sales_2019_02_1.csv", [CSV_HEADER, '3,Lamp,1,10.50,02/01/19 08:00,"3 Ash St, Boise, ID 83702"\n'])
    st.stream_sales_files_to_bronze(spark, incoming, lake, ckpt, files_per_batch=1)
    st.stream_sales_files_to_bronze(spark, incoming, lake, ckpt, files_per_batch=1)
    rows = sorted(((r.source_file, r.order_id) for r in lake.bronze.read().collect()), key=repr)
    assert rows == sorted([
        ("Sales_2019_01_1.csv", "1"), ("Sales_2019_01_1.csv", None), ("Sales_2019_01_2.csv", "2"),
        ("Sales_2019_02_1.csv", "Order ID"), ("Sales_2019_02_1.csv", "3"),
    ], key=repr)
    assert {r.source_system for r in lake.bronze.read().collect()} == {"carga inicial CSV"}


def test_view_repeat_after_restart_is_still_ignored(spark, scratch_dir):
    # Made-up view rows for the test.
    schema = "user_nickname string, movie_title string, movie_director string, view_date date"
    import datetime as dt

    day = dt.date(2024, 3, 1)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    root, ckpt = os.path.join(scratch_dir, "lake"), os.path.join(scratch_dir, "ckpt")

    def arrive(name, rows):
        folder = os.path.join(scratch_dir, "staged", name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
        _feed(spark, source, folder)

    arrive("first", [("u1", "M", "D", day), ("u2", "M", "D", day), ("u3", "M", None, day)])
    st.stream_daily_view_counts(spark, _stream_of(spark, source, schema), root, ckpt)
    arrive("second", [("u1", "M", "D", day), ("u3", "M", None, day), ("u4", "M", "D", day)])
    table = st.stream_daily_view_counts(spark, _stream_of(spark, source, schema), root, ckpt)
    got = sorted(map(tuple, st.current_daily_view_counts(table).collect()), key=repr)
    assert got == sorted([(day, "M", "D", 3), (day, "M", None, 1)], key=repr)
