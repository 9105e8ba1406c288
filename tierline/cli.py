"""Run one job from the command line, e.g. with spark-submit.

    spark-submit tierline/cli.py medallion_run /data/tables --output /data/out/monthly
    python -m tierline.cli foreign_key_orphans /data/tables --show 20

The job reads the tables in the given folder; its result is written as
Parquet to ``--output`` (a new folder) or shown on the console.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tierline.plans import platform_jobs as pj
from tierline.plans import sales_jobs as sj
from tierline.plans import users_versions as uv
from tierline.streaming import jobs as st

# Command-line names of the jobs.
JOBS = {
    "bronze_ingest": sj.bronze_ingest_job,
    "silver_clean": sj.silver_clean_job,
    "monthly_revenue": sj.monthly_revenue_job,
    "top_cities": sj.top_cities_job,
    "medallion_run": sj.medallion_run_job,
    "late_sales_merge": sj.late_sales_merge_job,
    "late_sales_propagate": sj.late_sales_propagate_job,
    "gold_refresh": sj.gold_refresh_job,
    "gold_history": sj.gold_history_job,
    "revenue_correction_diff": sj.revenue_correction_diff_job,
    "top_cities_correction_diff": sj.top_cities_correction_diff_job,
    "silver_incremental_refresh": sj.silver_incremental_refresh_job,
    "rejected_lines": sj.rejected_lines_job,
    "repeated_lines": sj.repeated_lines_job,
    "daily_revenue": sj.daily_revenue_job,
    "product_revenue": sj.product_revenue_job,
    "order_summary": sj.order_summary_job,
    "units_by_city_state": sj.units_by_city_state_job,
    "late_file_lines": sj.late_file_lines_job,
    "line_amount_quantiles": sj.line_amount_quantiles_job,
    "users_versioned_updates": uv.users_versioned_updates_job,
    "users_table_history": uv.users_table_history_job,
    "movie_view_counts": pj.movie_view_counts_job,
    "top_movies_by_viewers": pj.top_movies_by_viewers_job,
    "approx_distinct_viewers": pj.approx_distinct_viewers_job,
    "monthly_active_viewers": pj.monthly_active_viewers_job,
    "user_last_view": pj.user_last_view_job,
    "views_before_registration": pj.views_before_registration_job,
    "latest_ratings": pj.latest_ratings_job,
    "movie_rating_summary": pj.movie_rating_summary_job,
    "rating_model_quality": pj.rating_model_quality_job,
    "active_contracts_by_plan": pj.active_contracts_by_plan_job,
    "overlapping_contracts": pj.overlapping_contracts_job,
    "shared_account_clusters": pj.shared_account_clusters_job,
    "primary_key_violations": pj.primary_key_violations_job,
    "foreign_key_orphans": pj.foreign_key_orphans_job,
    "not_null_violations": pj.not_null_violations_job,
    "unique_violations": pj.unique_violations_job,
    "case_insensitive_conflicts": pj.case_insensitive_conflicts_job,
    "users_typed_load": pj.users_typed_load_job,
    "ratings_typed_load": pj.ratings_typed_load_job,
    "restrict_blocked_deletes": pj.restrict_blocked_deletes_job,
    "cascade_delete_users": pj.cascade_delete_users_job,
    "cascade_rename_users": pj.cascade_rename_users_job,
    "customer_documents_nested": pj.customer_documents_nested_job,
    "order_product_lines": pj.order_product_lines_job,
    "order_total_check": pj.order_total_check_job,
    "customer_order_summary": pj.customer_order_summary_job,
    "orders_missing_customer": pj.orders_missing_customer_job,
    "row_counts": pj.collection_row_counts_job,
    "table_profile": pj.table_profile_job,
    "column_null_counts": pj.column_null_counts_job,
    "ratings_without_views": pj.ratings_without_views_job,
    "movies_import_named": pj.movies_import_named_job,
    "stream_monthly_revenue": st.sales_stream_monthly_revenue_job,
    "stream_late_sales_merge": st.late_sales_stream_merge_job,
    "stream_daily_view_counts": st.views_stream_daily_counts_job,
    "stream_ratings_average": st.ratings_stream_movie_average_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one tierline job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tierline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
