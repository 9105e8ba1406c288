"""DuckDB side of the comparisons: the given tables as views, rows normalised."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "sales_raw", "late_sales", "users", "profiles", "contract_types", "contracts", "movies",
    "movie_views", "ratings", "shop_customers", "shop_products", "shop_orders",
]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.read_parquet(f"{os.path.join(data_dir, t)}.parquet").create_view(t)
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = normalised(spark_df.collect())
    want = normalised(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the expected-results SQL"
    assert got == want, [r for r in got if r not in want][:5]
