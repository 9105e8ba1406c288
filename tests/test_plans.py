"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.plans import plan_text
from tierline.operators import platform
from tierline.operators import sales as ops
from tierline.operators.changes import rows_missing_from
from tierline.plans.sales_jobs import silver_plan
from tierline.plans.sales_pipeline import SalesLake, build_silver, ingest_bronze
from tierline.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_year_scan_reads_one_partition(spark, scratch_dir, sf_small):
    lake = SalesLake(spark, scratch_dir)
    sv = build_silver(lake, ingest_bronze(lake, read_table(spark, sf_small, "sales_raw"), T0))
    plan = plan_text(lake.silver.read(sv).filter(F.col("year") == 2019))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2019)" in plan


def test_reports_aggregate_before_the_shuffle(spark, sf_small):
    plan = plan_text(ops.monthly_revenue(silver_plan(spark, sf_small)))
    assert "Functions [1]: [partial_sum(" in plan
    assert "Arguments: hashpartitioning(_groupingexpression" in plan or "Arguments: hashpartitioning(month" in plan
    assert "PushedFilters: [IsNotNull(product), Not(EqualTo(product,Product))]" in plan


def test_top_k_is_a_distributed_top_k(spark, sf_small):
    report = silver_plan(spark, sf_small).groupBy("city").agg(F.sum("quantity").alias("units"))
    plan = plan_text(report.orderBy(F.desc("units")).limit(10))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_text(platform.monthly_active_viewers(read_table(spark, sf_small, "movie_views")))
    assert "ReadSchema: struct<user_nickname:string,movie_title:string,movie_director:string,view_date:date>" in plan
    plan = plan_text(platform.latest_ratings(read_table(spark, sf_small, "ratings")).select("imdb_id", "rating"))
    assert "comment" in plan  # the ordering needs the comment
    plan = plan_text(read_table(spark, sf_small, "movies").select("title"))
    assert "ReadSchema: struct<title:string>" in plan


def test_merge_reduces_the_target_to_the_source_keys(spark, sf_small):
    target = read_table(spark, sf_small, "sales_raw")
    source = read_table(spark, sf_small, "late_sales")
    plan = plan_text(rows_missing_from(source, target, ["order_id"]))
    assert "LeftSemi" in plan and "LeftAnti" in plan
    assert "ReadSchema: struct<order_id:string>" in plan


def test_view_counts_aggregate_views_before_the_catalog_join(spark, sf_small):
    plan = plan_text(
        platform.movie_view_counts(read_table(spark, sf_small, "movies"), read_table(spark, sf_small, "movie_views"))
    )
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_plan_pairs_every_row_of_a_group(spark, sf_small):
    contracts = read_table(spark, sf_small, "contracts")
    plan = plan_text(platform.overlapping_contracts(contracts))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_view_reports_do_not_double_the_view_rows(spark, sf_small):
    views = read_table(spark, sf_small, "movie_views")
    for df in (platform.views_per_movie(views), platform.monthly_active_viewers(views)):
        assert "Expand" not in plan_text(df)
