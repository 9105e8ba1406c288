"""Sales jobs over the given tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``sales_raw`` (raw CSV lines, all text) and ``late_sales``
(a typed correction batch). Jobs that publish layers write them below a fresh
folder of the session's shared root (see ``tierline.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import sales as ops
from tierline.operators.baskets import order_products, products_sold_together
from tierline.operators.changes import compare_reports
from tierline.plans.sales_pipeline import (
    SalesLake,
    bronze_rows,
    build_silver,
    ingest_bronze,
    inserted_rows,
    merge_late,
    propagate_late,
    refresh_gold_incrementally,
    refresh_silver_incrementally,
    run_correction,
    run_first_load,
    undo_correction,
    utc_now,
)
from tierline.sources.tables import read_table
from tierline.sources.versioned import VersionedTable, replace_named_table
from tierline.workspace import new_run_dir


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")


def _late(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "late_sales")


def silver_plan(spark: SparkSession, data_dir: str, load_time=None) -> DataFrame:
    """Silver rows computed straight from the raw lines, without storing layers.

    Used by read-only reports: one scan, filter and projection pipeline that
    Spark prunes to the columns the report needs.
    """
    return ops.clean_sales(bronze_rows(_raw(spark, data_dir), load_time or utc_now()))


def _lake(spark: SparkSession, job: str) -> SalesLake:
    return SalesLake(spark, new_run_dir(spark, job))


# ---------------------------------------------------------------- layer jobs


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every raw sales line in bronze with load time and source label."""
    lake = _lake(spark, "bronze_ingest")
    v = ingest_bronze(lake, _raw(spark, data_dir))
    return lake.bronze.read(v)


def silver_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, then silver cleaned from the stored bronze, partitioned by year."""
    lake = _lake(spark, "silver_clean")
    bv = ingest_bronze(lake, _raw(spark, data_dir))
    sv = build_silver(lake, bv)
    return lake.silver.read(sv)


def _publish_report(spark: SparkSession, job: str, report: DataFrame, name: str) -> DataFrame:
    root = new_run_dir(spark, job)
    table = VersionedTable(spark, f"{root}/gold/{name}")
    v = table.overwrite(report.coalesce(1), parameters={"step": job})
    stored = table.read(v)
    replace_named_table(stored, name, f"{root}/named")
    return stored


def monthly_revenue_job(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Gold report of revenue per month of ``year``, written by path and by name."""
    report = ops.monthly_revenue(silver_plan(spark, data_dir), year)
    return _publish_report(spark, "monthly_revenue", report, "gold_monthly_revenue").orderBy("month")


def top_cities_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Gold report of the ``k`` cities with the most units, by path and by name."""
    report = ops.top_cities(silver_plan(spark, data_dir), k)
    return _publish_report(spark, "top_cities", report, "gold_top_cities").orderBy("rank")


def medallion_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines -> bronze -> silver -> both gold reports; returns the monthly report."""
    lake = _lake(spark, "medallion_run")
    versions = run_first_load(lake, _raw(spark, data_dir))
    return lake.gold_monthly.read(versions["gold_monthly"]).orderBy("month")


# ----------------------------------------------------------- correction jobs


def late_sales_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert late sales whose order id bronze does not hold; returns inserted rows."""
    lake = _lake(spark, "late_sales_merge")
    ingest_bronze(lake, _raw(spark, data_dir))
    v = merge_late(lake, _late(spark, data_dir))
    return inserted_rows(lake, v)


def bronze_order_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines (after the merge) whose order id is one of the late batch's ids."""
    lake = _lake(spark, "bronze_order_lookup")
    ingest_bronze(lake, _raw(spark, data_dir))
    v = merge_late(lake, _late(spark, data_dir))
    keys = _late(spark, data_dir).select("order_id").dropna().distinct()
    return lake.bronze.read(v).join(keys, "order_id", "left_semi")


def late_sales_propagate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after the late rows were cleaned and added to it."""
    lake = _lake(spark, "late_sales_propagate")
    bv = ingest_bronze(lake, _raw(spark, data_dir))
    build_silver(lake, bv)
    mv = merge_late(lake, _late(spark, data_dir))
    sv = propagate_late(lake, mv)
    return lake.silver.read(sv)


def _corrected_lake(spark: SparkSession, data_dir: str, job: str):
    lake = _lake(spark, job)
    first = run_first_load(lake, _raw(spark, data_dir))
    second = run_correction(lake, _late(spark, data_dir))
    return lake, first, second


def gold_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue recomputed after the correction, each late row counted once."""
    lake, _, after = _corrected_lake(spark, data_dir, "gold_refresh")
    return lake.gold_monthly.read(after["gold_monthly"]).orderBy("month")


def revenue_correction_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue before and after the correction, by the versions written."""
    lake, before, after = _corrected_lake(spark, data_dir, "revenue_correction_diff")
    return compare_reports(
        lake.gold_monthly.read(before["gold_monthly"]),
        lake.gold_monthly.read(after["gold_monthly"]),
        ["month"],
        "revenue",
        "revenue_before",
        "revenue_after",
    ).orderBy("month")


def top_cities_correction_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten cities before and after the correction, by the versions written."""
    lake, before, after = _corrected_lake(spark, data_dir, "top_cities_correction_diff")
    return compare_reports(
        lake.gold_cities.read(before["gold_cities"]),
        lake.gold_cities.read(after["gold_cities"]),
        ["city"],
        "units",
        "units_before",
        "units_after",
    )


def gold_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the monthly revenue gold table after the first load and the
    correction, newest first, with the operation and rows of each."""
    lake, _, _ = _corrected_lake(spark, data_dir, "gold_history")
    return lake.gold_monthly.history().select(
        "version", "operation", "rows_written", "committed_at"
    ).orderBy(F.desc("version"))


def silver_summary_by_source(silver: DataFrame, year: int = 2019) -> DataFrame:
    """Rows and revenue of ``year`` per source label of a silver table."""
    amount = F.when(F.col("year") == year, F.col("quantity") * F.col("price"))
    return silver.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amount).cast("decimal(38,2)").alias("revenue"),
    )


def correction_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction run twice after the first load; silver per source label."""
    lake = _lake(spark, "correction_rerun")
    run_first_load(lake, _raw(spark, data_dir))
    late = _late(spark, data_dir)
    run_correction(lake, late)
    run_correction(lake, late)
    return silver_summary_by_source(lake.silver.read())


def correction_undo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load, correction, and the correction taken back; rows of bronze and silver before and after."""
    lake, _, before = _corrected_lake(spark, data_dir, "correction_undo")
    after = undo_correction(lake)
    rows = [
        (name, table.row_count(before[name]), table.row_count(before[name]) - table.row_count(after[name]), table.row_count(after[name]))
        for name, table in (("bronze", lake.bronze), ("silver", lake.silver))
    ]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def gold_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both gold reports kept up to date by what silver gained in the first load and in the correction."""
    lake = _lake(spark, "gold_incremental")
    build_silver(lake, ingest_bronze(lake, _raw(spark, data_dir)))
    refresh_gold_incrementally(lake)
    propagate_late(lake, merge_late(lake, _late(spark, data_dir)))
    refresh_gold_incrementally(lake)
    months = lake.gold_monthly.read().select(
        F.lit("month").alias("report"), F.col("month").alias("position"), F.lit(None).cast("string").alias("city"), F.col("revenue").alias("value")
    )
    cities = lake.gold_cities.read().select(
        F.lit("city").alias("report"), F.col("rank").alias("position"), "city", F.col("units").cast(ops.MONEY).alias("value")
    )
    return months.unionByName(cities)


def silver_incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver brought up to date after the first load and again after the merge."""
    lake = _lake(spark, "silver_incremental_refresh")
    ingest_bronze(lake, _raw(spark, data_dir))
    refresh_silver_incrementally(lake)
    merge_late(lake, _late(spark, data_dir))
    v = refresh_silver_incrementally(lake)
    return lake.silver.read(v)


def silver_year_scan_job(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One year of stored silver; the year filter prunes partitions at the scan."""
    lake = _lake(spark, "silver_year_scan")
    bv = ingest_bronze(lake, _raw(spark, data_dir))
    sv = build_silver(lake, bv)
    return lake.silver.read(sv).filter(F.col("year") == year)


# ------------------------------------------------------------- read-only jobs


def rejected_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines silver drops or cannot fully parse, stored in a quarantine table."""
    rejected = ops.rejected_lines(bronze_rows(_raw(spark, data_dir), utc_now()))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'rejected_lines')}/quarantine/sales")
    v = table.overwrite(rejected, parameters={"step": "quarantine"})
    return table.read(v)


def correction_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the late-sales correction does to each late line, and why."""
    return ops.correction_audit(read_table(spark, data_dir, "late_sales"), read_table(spark, data_dir, "sales_raw"))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that occur more than once, with their number of copies."""
    return ops.repeated_lines(_raw(spark, data_dir))


def units_by_city_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and lines per city and state over all years."""
    return ops.units_by_city_state(silver_plan(spark, data_dir))


def product_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product and year."""
    return ops.product_revenue(silver_plan(spark, data_dir))


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per calendar day of sale."""
    return ops.daily_revenue(silver_plan(spark, data_dir))


def order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, amount, first and last time and products per order."""
    return ops.order_summary(silver_plan(spark, data_dir))


def products_sold_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift over chance."""
    path = f"{new_run_dir(spark, 'products_sold_together')}/order_products"
    order_products(silver_plan(spark, data_dir)).write.parquet(path)
    items = spark.read.schema("order_id string, product string").parquet(path)
    return products_sold_together(items, items.select("order_id").distinct().count())


def late_file_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales file, lines dated before the month the file covers."""
    return ops.late_file_lines(silver_plan(spark, data_dir))


def revenue_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue grew with every later monthly file."""
    return ops.revenue_restatements(silver_plan(spark, data_dir))


def versions_cleanup_job(spark: SparkSession, data_dir: str, keep: int = 1) -> DataFrame:
    """Bronze written four times, then only its ``keep`` newest versions; each version with the rows it still holds."""
    lake = _lake(spark, "versions_cleanup")
    for _ in range(2):
        ingest_bronze(lake, _raw(spark, data_dir))
        merge_late(lake, _late(spark, data_dir))
    lake.bronze.remove_old_versions(keep)
    kept = set(lake.bronze.readable_versions())
    rows = [(v, v in kept, lake.bronze.read(v).count() if v in kept else None) for v in range(lake.bronze.latest_version() + 1)]
    return spark.createDataFrame(rows, "version bigint, readable boolean, rows bigint")


def line_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line amounts per year."""
    return ops.line_amount_quantiles(silver_plan(spark, data_dir))


