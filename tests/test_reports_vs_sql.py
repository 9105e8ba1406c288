"""Every job with expected-results SQL gives the same rows as DuckDB over the tables.

Runs over the medium tables and over the small copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.duck import assert_same_rows, connect
from tierline.operators import baskets, integrity, platform, profiling, sales, shop
from tierline.plans import platform_jobs as pj
from tierline.plans import sales_jobs as sj
from tierline.plans import users_versions as uv

CASES = [
    (sj.monthly_revenue_job, sales.MONTHLY_REVENUE_2019_SQL),
    (sj.top_cities_job, sales.TOP_CITIES_BY_UNITS_SQL),
    (sj.units_by_city_state_job, sales.UNITS_BY_CITY_STATE_SQL),
    (sj.product_revenue_job, sales.PRODUCT_REVENUE_SQL),
    (sj.daily_revenue_job, sales.DAILY_REVENUE_SQL),
    (sj.order_summary_job, sales.ORDER_SUMMARY_SQL),
    (sj.late_file_lines_job, sales.LATE_FILE_LINES_SQL),
    (sj.repeated_lines_job, sales.REPEATED_RAW_LINES_SQL),
    (sj.rejected_lines_job, sales.REJECTED_LINES_SQL),
    (sj.revenue_correction_diff_job, sales.REVENUE_CORRECTION_DIFF_SQL),
    (sj.top_cities_correction_diff_job, sales.TOP_CITIES_CORRECTION_DIFF_SQL),
    (sj.correction_rerun_job, sales.SILVER_BY_SOURCE_AFTER_CORRECTION_SQL),
    (sj.products_sold_together_job, "WITH" + sales.SILVER_FROM_RAW_SQL + baskets.PRODUCTS_SOLD_TOGETHER_SQL),
    (sj.correction_undo_job, sales.CORRECTION_UNDO_SQL),
    (sj.gold_incremental_job, sales.GOLD_AFTER_CORRECTION_SQL),
    (pj.contract_version_changes_job, integrity.CONTRACT_VERSION_CHANGES_SQL),
    (pj.movie_view_counts_job, platform.MOVIE_VIEW_COUNTS_SQL),
    (pj.top_movies_by_viewers_job, platform.TOP_MOVIES_BY_VIEWERS_SQL),
    (pj.monthly_active_viewers_job, platform.MONTHLY_ACTIVE_VIEWERS_SQL),
    (pj.user_last_view_job, platform.USER_LAST_VIEW_SQL),
    (pj.views_before_registration_job, platform.VIEWS_BEFORE_REGISTRATION_SQL),
    (pj.latest_ratings_job, platform.LATEST_RATINGS_SQL),
    (pj.movie_rating_summary_job, platform.MOVIE_RATING_SUMMARY_SQL),
    (pj.active_contracts_by_plan_job, platform.ACTIVE_CONTRACTS_BY_PLAN_SQL),
    (pj.overlapping_contracts_job, platform.OVERLAPPING_CONTRACTS_SQL),
    (pj.movies_import_named_job, platform.MOVIES_AS_GIVEN_SQL),
    (uv.users_versioned_updates_job, platform.USERS_AFTER_UPDATES_SQL),
    (uv.users_read_version_job, platform.USERS_AS_GIVEN_SQL),
    (pj.primary_key_violations_job, integrity.PRIMARY_KEY_VIOLATIONS_SQL),
    (pj.foreign_key_orphans_job, integrity.FOREIGN_KEY_ORPHANS_SQL),
    (pj.not_null_violations_job, integrity.NOT_NULL_VIOLATIONS_SQL),
    (pj.unique_violations_job, integrity.UNIQUE_VIOLATIONS_SQL),
    (pj.users_typed_load_job, integrity.USERS_TYPED_LOAD_REJECTS_SQL),
    (pj.ratings_typed_load_job, integrity.RATINGS_TYPED_LOAD_REJECTS_SQL),
    (pj.restrict_blocked_deletes_job, integrity.RESTRICT_BLOCKED_DELETES_SQL),
    (pj.order_product_lines_job, shop.ORDER_PRODUCT_LINES_SQL),
    (pj.order_total_check_job, shop.ORDER_TOTAL_CHECK_SQL),
    (pj.customer_order_summary_job, shop.CUSTOMER_ORDER_SUMMARY_SQL),
    (pj.orders_missing_customer_job, shop.ORDERS_MISSING_CUSTOMER_SQL),
    (pj.collection_row_counts_job, profiling.COLLECTION_ROW_COUNTS_SQL),
    (pj.preview_rows_job, profiling.PREVIEW_CUSTOMERS_SQL),
    (pj.column_null_counts_job, profiling.COLUMN_NULL_COUNTS_SQL),
    (sj.correction_audit_job, sales.CORRECTION_AUDIT_SQL),
    (pj.platform_typed_load_job, integrity.PLATFORM_TYPED_LOAD_REJECTS_SQL),
    (pj.restrict_delete_movies_job, integrity.RESTRICT_DELETE_MOVIES_SQL),
    (pj.cascade_change_plans_job, integrity.CASCADE_CHANGE_PLANS_SQL),
    (pj.contract_plan_changes_job, platform.CONTRACT_PLAN_CHANGES_SQL),
    (pj.plan_viewing_by_month_job, platform.PLAN_VIEWING_BY_MONTH_SQL),
    (sj.revenue_restatements_job, sales.REVENUE_RESTATEMENTS_SQL),
    (pj.viewer_retention_job, platform.VIEWER_RETENTION_SQL),
    (pj.ratings_without_views_job, platform.RATINGS_WITHOUT_VIEWS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, connect(folder)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), con, sql)
