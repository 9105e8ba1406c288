"""Structured Streaming versions of the ingest, merge and report jobs.

Every stream reads files (new files in a folder are new input), keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` into a
versioned table. Each committed version records the stream and batch id, and
a batch that is replayed after a restart finds its version and writes nothing,
so output is exactly once even though a batch may run twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.sales_columns import FIRST_LOAD_LABEL, stamp_lineage
from tierline.operators import platform
from tierline.operators.changes import cast_to_target, rows_missing_from
from tierline.operators.sales import BRONZE_COLUMNS, MONEY, clean_sales
from tierline.plans.sales_pipeline import SalesLake, bronze_rows, ingest_bronze, late_bronze_rows
from tierline.sources.csv_files import CSV_OPTIONS, SALES_HEADER, text_schema, with_file_name
from tierline.sources.tables import read_stream_table, read_table
from tierline.sources.versioned import VersionedTable
from tierline.workspace import new_run_dir


def _idempotent_append(table: VersionedTable, stream_id: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        if table.find_version(stream=stream_id, batch=str(batch_id)) is not None:
            return
        table.append(batch, operation="STREAMING UPDATE", parameters={"stream": stream_id, "batch": batch_id})

    return write


def _idempotent_overwrite(table: VersionedTable, stream_id: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        if table.find_version(stream=stream_id, batch=str(batch_id)) is not None:
            return
        table.overwrite(batch, operation="STREAMING UPDATE", parameters={"stream": stream_id, "batch": batch_id})

    return write


def _run(stream_df: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, in as many batches as needed, then stop."""
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------------- sales


def stream_sales_files_to_bronze(
    spark: SparkSession,
    source_dir: str,
    lake: SalesLake,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Append each line of each new CSV file in ``source_dir`` to bronze, once.

    ``ingestion_time`` is the processing time of the line's batch.
    """
    lines = spark.readStream.schema(text_schema(SALES_HEADER)).options(**CSV_OPTIONS)
    if files_per_batch:
        lines = lines.option("maxFilesPerTrigger", files_per_batch)
    lines = lines.csv(source_dir)
    rows = stamp_lineage(with_file_name(lines), F.current_timestamp(), FIRST_LOAD_LABEL).select(
        *BRONZE_COLUMNS
    )
    _run(rows, _idempotent_append(lake.bronze, checkpoint), checkpoint)


def monthly_revenue_table(root: str, spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, f"{root}/gold/streaming_monthly_revenue")


def stream_monthly_revenue(
    spark: SparkSession, raw: DataFrame, root: str, checkpoint: str
) -> VersionedTable:
    """Revenue and cleaned lines per (year, month) of a stream of raw sales lines,
    updated after every batch."""
    silver = clean_sales(bronze_rows(raw, F.current_timestamp()))
    report = (
        silver.filter(F.col("year").isNotNull())
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(
            F.sum(F.col("quantity") * F.col("price")).cast(MONEY).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    table = monthly_revenue_table(root, spark)
    _run(report, _idempotent_overwrite(table, checkpoint), checkpoint, output_mode="complete")
    return table


def stream_late_sales_merge(
    spark: SparkSession,
    late: DataFrame,
    lake: SalesLake,
    first_load_version: int,
    checkpoint: str,
    load_time=None,
) -> None:
    """Insert streamed late rows whose order id the first-load bronze lacks.

    Every batch is compared with the same first-load version, so the result
    does not depend on where batch boundaries fall.
    """
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc)
    target = lake.bronze.read(first_load_version)
    target_schema = target.schema
    stream_id = checkpoint

    def merge(batch: DataFrame, batch_id: int) -> None:
        if lake.bronze.find_version(stream=stream_id, batch=str(batch_id)) is not None:
            return
        source = cast_to_target(late_bronze_rows(batch, load_time), target_schema)
        inserted = rows_missing_from(source, target, ["order_id"])
        lake.bronze.append(
            inserted,
            operation="MERGE",
            parameters={"stream": stream_id, "batch": batch_id, "read_version": first_load_version},
        )

    _run(late, merge, checkpoint)


# ---------------------------------------------------------------- platform


VIEW_KEYS = ["view_date", "movie_title", "movie_director"]


def stream_daily_view_counts(
    spark: SparkSession, views: DataFrame, root: str, checkpoint: str
) -> VersionedTable:
    """Distinct viewers per (day, movie), updated as view rows stream in.

    Exact repeats are dropped by streaming state however late they come; the
    sink appends the changed counts, which only grow, so a key's current count
    is its largest stored value.
    """
    counts = (
        views.filter(F.col("view_date").isNotNull())
        .dropDuplicates(["user_nickname", *VIEW_KEYS])
        .groupBy(*VIEW_KEYS)
        .agg(F.count(F.lit(1)).alias("views"))
    )
    table = VersionedTable(spark, f"{root}/gold/daily_view_counts")
    _run(counts, _idempotent_append(table, checkpoint), checkpoint, output_mode="update")
    return table


def current_daily_view_counts(table: VersionedTable) -> DataFrame:
    return table.read().groupBy(*VIEW_KEYS).agg(F.max("views").alias("views"))


def stream_current_ratings(
    spark: SparkSession, ratings: DataFrame, root: str, checkpoint: str
) -> VersionedTable:
    """Current rating per (movie id, user) kept as streaming state.

    Each batch emits the keys whose current rating changed; they are appended
    to the current-ratings table. The ordering that picks the current rating
    is total, so the newest emitted row of a key is also its largest.
    """
    current = platform.latest_ratings(ratings)
    table = VersionedTable(spark, f"{root}/current_ratings")
    _run(current, _idempotent_append(table, checkpoint), checkpoint, output_mode="update")
    return table


def current_ratings(table: VersionedTable) -> DataFrame:
    return platform.latest_ratings(table.read())


# ------------------------------------------------- jobs over the given tables


def sales_stream_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales lines, clean them and keep monthly revenue up to date."""
    root = new_run_dir(spark, "stream_monthly_revenue")
    table = stream_monthly_revenue(
        spark, read_stream_table(spark, data_dir, "sales_raw"), root, f"{root}/checkpoints/monthly_revenue"
    )
    return table.read()


def late_sales_stream_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load to bronze, then stream the late batch in; returns the inserted rows."""
    lake = SalesLake(spark, new_run_dir(spark, "stream_late_merge"))
    first = ingest_bronze(lake, read_table(spark, data_dir, "sales_raw"))
    stream_late_sales_merge(
        spark, read_stream_table(spark, data_dir, "late_sales"), lake, first,
        f"{lake.root}/checkpoints/late_merge",
    )
    return lake.bronze.read_appended(first)


def views_stream_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream view rows and keep distinct viewers per day and movie up to date."""
    root = new_run_dir(spark, "stream_daily_views")
    table = stream_daily_view_counts(
        spark, read_stream_table(spark, data_dir, "movie_views"), root, f"{root}/checkpoints/daily_views"
    )
    return current_daily_view_counts(table)


def ratings_stream_movie_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ratings, keep the current one per user and movie, summarise per movie."""
    root = new_run_dir(spark, "stream_ratings")
    table = stream_current_ratings(
        spark, read_stream_table(spark, data_dir, "ratings"), root, f"{root}/checkpoints/current_ratings"
    )
    return platform.movie_rating_summary(current_ratings(table))
