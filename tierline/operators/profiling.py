"""Row counts, column profiles and ordered previews of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (repeats and all-NULL rows included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def table_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each column's position, name and type, with its table's row count.

    The columns come from the schemas (metadata); the counts are one
    aggregation per table, joined on the table name.
    """
    columns = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schema_rows = spark.createDataFrame(columns, _PROFILE_SCHEMA)
    counts = row_counts(tables).withColumnRenamed("rows", "row_count")
    return schema_rows.join(counts, "table_name").select(
        "table_name", "position", "column_name", "data_type", "row_count"
    )


def column_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table, with its position and the table's row count.

    One aggregation per table counts the NULLs of all its columns in a single
    scan; the counts are then turned into one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        per_column = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").alias("nulls"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(
            counts.select(F.col("_rows").alias("row_count"), per_column.alias("c")).select(
                F.lit(name).alias("table_name"),
                "c.position",
                "c.column_name",
                "c.nulls",
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, key: Sequence[str] | str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest keys (a distributed top-k)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc() for k in keys]).limit(n)


#: Items that a summary of frequent values tracks; its counts are off by at most 3.5 / ITEMS of all values.
ITEMS = 4096


def column_summaries(df: DataFrame, name: str) -> DataFrame:
    """A summary of the values of every column of ``df`` but arrays, from one scan.

    Columns: table_name, column_name, n (values that are neither NULL nor NaN) and
    mergeable sketches of their distinct values, of their order (numbers) and of
    their frequent values (text).
    """
    sketches = []
    for field in df.schema:
        if isinstance(field.dataType, T.ArrayType):
            continue
        value, text, number = F.col(f"`{field.name}`"), isinstance(field.dataType, T.StringType), isinstance(field.dataType, T.NumericType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # -0.0 becomes 0.0
        sketches.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(value).alias("n"),
                F.hll_sketch_agg(value.cast("string"), F.lit(14)).alias("distinct"),
                _sketch("kll_sketch_agg_double", value.cast("double") if number else F.lit(None).cast("double"), 1000).alias("order"),
                _sketch("approx_top_k_accumulate", value if text else F.lit(None).cast("string"), ITEMS).alias("items"),
                F.lit(text).alias("is_text"),
            )
        )
    return df.agg(F.array(*sketches).alias("s")).select(F.explode("s").alias("s")).select(F.lit(name).alias("table_name"), "s.*")


def _sketch(function: str, value: Column, size: int) -> Column:
    return F.call_function(function, value, F.lit(size))


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per column from several, for example of a table and of rows appended to it."""
    return summaries.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n"),
        F.hll_union_agg("distinct").alias("distinct"),
        F.call_function("kll_merge_agg_double", F.col("order")).alias("order"),
        _sketch("approx_top_k_combine", F.col("items"), ITEMS).alias("items"),
        F.first("is_text").alias("is_text"),
    )


def profile_estimates(summaries: DataFrame) -> DataFrame:
    """Distinct values, median and frequent values of every summarised column.

    ``distinct_values`` is within 3 % in nearly all cases. ``median`` (number
    columns) is a value of the column whose place is within 1 % of the middle.
    ``frequent`` (text columns) lists the values that more than 0.75 % of the
    values are estimated to equal, so none above 1 % is missing.
    """
    size = F.call_function("kll_sketch_get_n_double", F.col("order"))
    median = F.when(size > 0, F.call_function("kll_sketch_get_quantile_double", F.col("order"), F.lit(0.5)))
    items = F.call_function("approx_top_k_estimate", F.col("items"), F.lit(200))
    frequent = F.transform(
        F.filter(items, lambda i: i["item"].isNotNull() & (i["count"] > 0.0075 * F.col("n"))),
        lambda i: F.struct(i["item"].alias("value"), i["count"].alias("rows")),
    )
    return summaries.select(
        "table_name", "column_name", F.hll_sketch_estimate("distinct").alias("distinct_values"), median.alias("median"),
        F.when(F.col("is_text"), frequent).alias("frequent"),
    )


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL over the given tables; the tests compare the jobs with them.

# Tables counted by the row-count report, in listing order.
COUNTED_TABLES = [
    "sales_raw", "late_sales", "users", "profiles", "contract_types", "contracts", "movies",
    "movie_views", "ratings", "shop_customers", "shop_products", "shop_orders",
]

COLLECTION_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in COUNTED_TABLES
)

PREVIEW_CUSTOMERS_SQL = "SELECT _id, nombre, email, direccion FROM shop_customers ORDER BY _id LIMIT 20"


def _null_count_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, {i + 1} AS position, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS row_count FROM {table}"
        for i, c in enumerate(columns)
    )


# Columns of the platform and shop tables, in stored order.
PROFILED_COLUMNS = {
    "users": ["nickname", "password", "email", "registration_date"],
    "profiles": ["user_nickname", "dni", "first_name", "last_name", "age", "mobile_number", "birth_date"],
    "contract_types": ["code", "description"],
    "contracts": ["user_nickname", "dni", "contract_type", "address", "city", "postal_code", "country",
                  "start_date", "end_date"],
    "movies": ["title", "director", "duration", "color", "aspect_ratio", "release_year", "age_rating", "country",
               "language", "budget", "gross_income", "imdb_link", "imdb_rating"],
    "movie_views": ["user_nickname", "movie_title", "movie_director", "view_date"],
    "ratings": ["imdb_id", "user_nickname", "movie_title", "movie_director", "rating", "comment", "rating_date"],
    "shop_customers": ["_id", "nombre", "email", "direccion"],
    "shop_products": ["_id", "nombre", "precio", "vendedor_id"],
    "shop_orders": ["_id", "cliente_id", "productos", "total", "fecha"],
}

COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(_null_count_sql(t, c) for t, c in PROFILED_COLUMNS.items())
