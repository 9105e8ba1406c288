"""Sales layers and reports as DataFrame -> DataFrame transforms.

``clean_sales`` turns bronze rows into silver rows; the report functions turn
silver rows into gold tables. All aggregations are plain ``groupBy().agg()``
so Spark combines partial results map-side before the shuffle; that keeps a
hot product or city (a large share of all lines) from landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.sales_columns import (
    SALES_COLUMNS,
    address_city,
    address_state,
    line_amount,
    parse_decimal,
    parse_integer,
    parse_order_ts,
)

RAW_COLUMNS = SALES_COLUMNS + ["source_file"]
BRONZE_COLUMNS = RAW_COLUMNS + ["ingestion_time", "source_system"]
DERIVED_COLUMNS = ["quantity", "price", "order_ts", "city", "state", "month", "year"]
SILVER_COLUMNS = BRONZE_COLUMNS + DERIVED_COLUMNS

MONEY = "decimal(38,2)"


def derive_sales_columns(df: DataFrame) -> DataFrame:
    """Typed quantity and price, parsed order time, city, state, month and year."""
    ts = parse_order_ts(F.col("order_date"))
    return df.withColumns(
        {
            "quantity": parse_integer(F.col("quantity_ordered"), "int"),
            "price": parse_decimal(F.col("price_each"), "decimal(12,2)"),
            "order_ts": ts,
            "city": address_city(F.col("purchase_address")),
            "state": address_state(F.col("purchase_address")),
            "month": F.month(ts),
            "year": F.year(ts),
        }
    )


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Silver rows: drop incomplete and header lines, then type and parse.

    A line is incomplete when any of the six sales columns is NULL; a header
    line repeated inside a file has the product ``Product``. Repeated lines
    stay; values that do not parse become NULL.
    """
    kept = bronze.dropna(how="any", subset=SALES_COLUMNS).filter(F.col("product") != "Product")
    return derive_sales_columns(kept).select(*bronze.columns, *DERIVED_COLUMNS)


def correction_audit(late: DataFrame, raw: DataFrame) -> DataFrame:
    """Every late line with what the correction does to it, and why.

    Lines of orders that ``raw`` knows are skipped; of the others, silver drops
    incomplete and header lines.
    """
    asked = late.select("order_id").dropna().distinct()
    known = raw.select("order_id").join(asked, "order_id", "left_semi").distinct().withColumn("known", F.lit(True))
    incomplete = F.greatest(*[F.col(c).isNull() for c in SALES_COLUMNS])
    reason = (
        F.when(F.col("known"), F.lit("known order"))
        .when(incomplete, F.lit("incomplete"))
        .when(F.col("product") == "Product", F.lit("header"))
    )
    status = F.when(F.col("known"), F.lit("skipped")).when(F.col("reason").isNotNull(), F.lit("dropped"))
    return (
        late.join(known, "order_id", "left")
        .withColumn("reason", reason)
        .select(*late.columns, F.coalesce(status, F.lit("inserted")).alias("status"), "reason")
    )


def rejected_lines(bronze: DataFrame) -> DataFrame:
    """Bronze lines that silver drops or cannot fully parse, with the reasons."""
    incomplete = F.greatest(*[F.col(c).isNull() for c in SALES_COLUMNS])
    header = F.coalesce(F.col("product") == "Product", F.lit(False))
    parsed = derive_sales_columns(bronze)
    dropped_reasons = F.array_compact(
        F.array(
            F.when(incomplete, F.lit("incomplete")),
            F.when(header, F.lit("header")),
        )
    )
    parse_reasons = F.array_compact(
        F.array(
            *[
                F.when(F.col(c).isNull(), F.lit(label))
                for c, label in [
                    ("quantity", "quantity"),
                    ("price", "price"),
                    ("order_ts", "date"),
                    ("city", "city"),
                    ("state", "state"),
                ]
            ]
        )
    )
    reasons = F.when(incomplete | header, dropped_reasons).otherwise(parse_reasons)
    return (
        parsed.select(*RAW_COLUMNS, reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def _amount_sum():
    return F.sum(line_amount(F.col("quantity"), F.col("price"))).cast(MONEY)


def monthly_revenue(silver: DataFrame, year: int = 2019) -> DataFrame:
    """Revenue per month of ``year``; months without lines have no row."""
    return (
        silver.filter(F.col("year") == F.lit(year))
        .groupBy(F.col("month").cast("int").alias("month"))
        .agg(_amount_sum().alias("revenue"))
        .orderBy("month")
    )


def top_cities(silver: DataFrame, k: int = 10, keys: tuple[str, ...] = ("city",)) -> DataFrame:
    """The ``k`` groups with the most units; ties broken by the keys, NULLs last.

    ``orderBy`` next to ``limit`` plans as a distributed top-k
    (TakeOrderedAndProject), so only ``k`` rows per task reach the final merge.
    """
    order = [F.col("units").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    top = (
        silver.groupBy(*keys)
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .orderBy(*order)
        .limit(k)
    )
    # At most k rows remain, so one ordered window over them is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, "units")


def report_sums(silver: DataFrame) -> DataFrame:
    """Sums behind both reports: (report, year, month, city, lines, valued, total).

    ``valued`` counts the lines that have a value, for a group without any has no
    total. Sums of several parts of silver can be added and subtracted.
    """
    none = F.lit(None)
    values = F.array(
        F.struct(
            F.lit("month").alias("report"), F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
            none.cast("string").alias("city"), line_amount(F.col("quantity"), F.col("price")).cast(MONEY).alias("value"),
        ),
        F.struct(
            F.lit("city").alias("report"), none.cast("int").alias("year"), none.cast("int").alias("month"),
            F.col("city"), F.col("quantity").cast(MONEY).alias("value"),
        ),
    )
    return silver.select(F.explode(values).alias("v")).select("v.*").groupBy("report", "year", "month", "city").agg(
        F.count(F.lit(1)).alias("lines"), F.count("value").alias("valued"), F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("total")
    )


def added_sums(gained: list[DataFrame], lost: list[DataFrame]) -> DataFrame:
    """The sums of all of ``gained`` without those of ``lost``; groups that have no line left go."""
    signed = [part.withColumn("sign", F.lit(sign)) for parts, sign in ((gained, 1), (lost, -1)) for part in parts]
    sums = reduce(DataFrame.unionByName, signed).groupBy("report", "year", "month", "city").agg(
        *[F.sum(F.col(c) * F.col("sign")).cast(kind).alias(c) for c, kind in (("lines", "long"), ("valued", "long"), ("total", MONEY))]
    )
    return sums.filter("lines > 0")


def monthly_revenue_from_sums(sums: DataFrame, year: int = 2019) -> DataFrame:
    """``monthly_revenue`` from stored sums."""
    revenue = F.when(F.col("valued") > 0, F.col("total")).alias("revenue")
    return sums.filter((F.col("report") == "month") & (F.col("year") == year)).select("month", revenue).orderBy("month")


def top_cities_from_sums(sums: DataFrame, k: int = 10) -> DataFrame:
    """``top_cities`` from stored sums."""
    units = F.when(F.col("valued") > 0, F.col("total")).alias("quantity")
    return top_cities(sums.filter(F.col("report") == "city").select("city", units), k)


def units_by_city_state(silver: DataFrame) -> DataFrame:
    return silver.groupBy("city", "state").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def product_revenue(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.col("year").cast("int").alias("year"), "product").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        _amount_sum().alias("revenue"),
    )


def daily_revenue(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("order_ts").isNotNull())
        .groupBy(F.to_date("order_ts").alias("day"))
        .agg(_amount_sum().alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )


def order_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        _amount_sum().alias("amount"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
        F.count_distinct("product").alias("products"),
    )


def late_file_lines(silver: DataFrame) -> DataFrame:
    """Per file, lines dated before the month the file covers (``Sales_YYYY_MM_k.csv``)."""
    pattern = r"^Sales_([0-9]{4})_([0-9]{2})_"
    named = F.col("source_file").rlike(pattern)
    file_month = F.when(
        named,
        F.try_make_timestamp(
            F.regexp_extract("source_file", pattern, 1).cast("int"),
            F.regexp_extract("source_file", pattern, 2).cast("int"),
            F.lit(1),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ),
    )
    return (
        silver.filter(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("order_ts") < file_month, 1)).alias("late_lines"),
            F.count(F.when(F.col("order_ts").isNull(), 1)).alias("unparsed"),
        )
    )


def revenue_restatements(silver: DataFrame) -> DataFrame:
    """Revenue that each monthly file added to each month of sale, and the total so far.

    Lines without a date, and lines of files not named ``Sales_YYYY_MM_k.csv``,
    are left out. The running total orders one row per pair of months.
    """
    pattern = r"^Sales_([0-9]{4})_([0-9]{2})_[0-9]+\.csv$"
    year, month = (F.regexp_extract("source_file", pattern, k).try_cast("int") for k in (1, 2))
    file_month = F.to_date(F.try_make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    added = (
        silver.filter(F.col("year").isNotNull())
        .select(F.to_date(F.trunc("order_ts", "month")).alias("sale_month"), file_month.alias("file_month"), "quantity", "price")
        .filter(F.col("file_month").isNotNull())
        .groupBy("sale_month", "file_month")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(_amount_sum(), F.lit(0)).cast(MONEY).alias("added"))
    )
    so_far = Window.partitionBy("sale_month").orderBy("file_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("total", F.sum("added").over(so_far).cast(MONEY))


def repeated_lines(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Lines identical in every column (NULL equal to NULL) that occur twice or more.

    Hardly any line repeats, so a task that counts lines holds nearly all it
    reads. Lines are therefore dealt out in small parts before they are
    counted, copies from different parts of the input apart.
    """
    return (
        raw.repartition(*columns, F.spark_partition_id())
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def line_amount_quantiles(
    silver: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate amount percentiles per year from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so no year's lines are gathered in one place; the rank error is at
    most ``1/accuracy`` of the lines.
    """
    rows = silver.filter(
        F.col("year").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    ).withColumn("amount", line_amount(F.col("quantity"), F.col("price")).cast("double"))
    q = F.percentile_approx("amount", list(probabilities), accuracy)
    agg = rows.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q")
    )
    return agg.select(
        "year",
        "lines",
        *[F.col("q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probabilities)],
    )


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL, computed from the raw lines; the tests compare the reports with them.

def silver_sql(source: str) -> str:
    """CTEs ``silver`` and ``silver_t`` cleaning the raw lines of ``source``."""
    return rf"""
silver AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(quantity_ordered, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(quantity_ordered, ' ') AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(trim(price_each, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(price_each, ' ') AS DECIMAL(12,2)) END AS price,
    COALESCE(
      CASE WHEN regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(order_date, '%m/%d/%y %H:%M') END,
      CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END) AS order_ts,
    trim(string_split(purchase_address, ',')[2], ' ') AS city,
    string_split(trim(string_split(purchase_address, ',')[3], ' '), ' ')[1] AS state
  FROM {source}
  WHERE order_id IS NOT NULL AND product IS NOT NULL AND quantity_ordered IS NOT NULL
    AND price_each IS NOT NULL AND order_date IS NOT NULL AND purchase_address IS NOT NULL
    AND product <> 'Product'
), silver_t AS (
  SELECT *, CAST(month(order_ts) AS INTEGER) AS month, CAST(year(order_ts) AS INTEGER) AS year,
         CAST(quantity AS DECIMAL(38,2)) * price AS amount
  FROM silver
)"""


SILVER_FROM_RAW_SQL = silver_sql("sales_raw")

MONTHLY_REVENUE_2019_SQL = (
    "WITH" + SILVER_FROM_RAW_SQL + """
SELECT month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM silver_t WHERE year = 2019 GROUP BY month ORDER BY month"""
)

TOP_CITIES_BY_UNITS_SQL = (
    "WITH" + SILVER_FROM_RAW_SQL + """
, g AS (SELECT city, CAST(sum(quantity) AS BIGINT) AS units FROM silver_t GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank,
       city, units
FROM g ORDER BY units DESC NULLS LAST, city ASC NULLS LAST LIMIT 10"""
)

UNITS_BY_CITY_STATE_SQL = (
    "WITH" + SILVER_FROM_RAW_SQL + """
SELECT city, state, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM silver_t GROUP BY city, state"""
)

PRODUCT_REVENUE_SQL = (
    "WITH" + SILVER_FROM_RAW_SQL + """
SELECT year, product, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM silver_t GROUP BY year, product"""
)

DAILY_REVENUE_SQL = (
    "WITH" + SILVER_FROM_RAW_SQL + """
SELECT CAST(order_ts AS DATE) AS day, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM silver_t WHERE order_ts IS NOT NULL GROUP BY 1"""
)

ORDER_SUMMARY_SQL = (
    "WITH" + SILVER_FROM_RAW_SQL + """
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount, min(order_ts) AS first_ts,
       max(order_ts) AS last_ts, count(DISTINCT product) AS products
FROM silver_t GROUP BY order_id"""
)

LATE_FILE_LINES_SQL = (
    "WITH" + SILVER_FROM_RAW_SQL + """
, f AS (SELECT *, make_timestamp(CAST(regexp_extract(source_file, '^Sales_([0-9]{4})_([0-9]{2})_', 1) AS INTEGER),
                                CAST(regexp_extract(source_file, '^Sales_([0-9]{4})_([0-9]{2})_', 2) AS INTEGER),
                                1, 0, 0, 0) AS file_month
        FROM silver_t)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE order_ts < file_month) AS late_lines,
       count(*) FILTER (WHERE order_ts IS NULL) AS unparsed
FROM f GROUP BY source_file"""
)

REPEATED_RAW_LINES_SQL = """
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, source_file,
       count(*) AS copies
FROM sales_raw
GROUP BY ALL HAVING count(*) > 1"""


# Raw lines after the late-sales correction: the first load plus the late rows
# whose order id the first load does not hold (NULL ids always inserted), as text.
CORRECTED_RAW_SQL = """
late_rows AS (
  SELECT order_id, product, CAST(quantity_ordered AS VARCHAR) AS quantity_ordered,
         CAST(price_each AS VARCHAR) AS price_each, order_date, purchase_address,
         CAST(NULL AS VARCHAR) AS source_file, 'libro oculto 2019' AS source_system
  FROM late_sales l
  WHERE l.order_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM sales_raw r WHERE r.order_id = l.order_id)),
corrected AS (
  SELECT *, 'carga inicial CSV' AS source_system FROM sales_raw
  UNION ALL SELECT * FROM late_rows)"""

_CORRECTED = "WITH" + CORRECTED_RAW_SQL + "," + silver_sql("corrected")

MONTHLY_REVENUE_AFTER_CORRECTION_SQL = _CORRECTED + """
SELECT month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM silver_t WHERE year = 2019 GROUP BY month ORDER BY month"""

REVENUE_CORRECTION_DIFF_SQL = _CORRECTED + """,
after AS (SELECT month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
          FROM silver_t WHERE year = 2019 GROUP BY month),
before AS (SELECT month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
           FROM silver_t WHERE year = 2019 AND source_system = 'carga inicial CSV' GROUP BY month)
SELECT coalesce(b.month, a.month) AS month, b.revenue AS revenue_before, a.revenue AS revenue_after,
       CAST(a.revenue - b.revenue AS DECIMAL(38,2)) AS change
FROM before b FULL JOIN after a ON a.month = b.month"""

TOP_CITIES_CORRECTION_DIFF_SQL = _CORRECTED + """,
g_after AS (SELECT city, CAST(sum(quantity) AS BIGINT) AS units FROM silver_t GROUP BY city),
g_before AS (SELECT city, CAST(sum(quantity) AS BIGINT) AS units FROM silver_t
             WHERE source_system = 'carga inicial CSV' GROUP BY city),
t_after AS (SELECT * FROM g_after ORDER BY units DESC NULLS LAST, city ASC NULLS LAST LIMIT 10),
t_before AS (SELECT * FROM g_before ORDER BY units DESC NULLS LAST, city ASC NULLS LAST LIMIT 10)
SELECT coalesce(b.city, a.city) AS city, b.units AS units_before, a.units AS units_after,
       a.units - b.units AS change
FROM t_before b FULL JOIN t_after a ON a.city IS NOT DISTINCT FROM b.city"""

SILVER_BY_SOURCE_AFTER_CORRECTION_SQL = _CORRECTED + """
SELECT source_system, count(*) AS rows,
       CAST(sum(CASE WHEN year = 2019 THEN amount END) AS DECIMAL(38,2)) AS revenue
FROM silver_t GROUP BY source_system"""

CORRECTION_UNDO_SQL = _CORRECTED + """
SELECT 'bronze' AS table_name, count(*) AS rows_before,
       count(*) FILTER (source_system = 'libro oculto 2019') AS rows_removed,
       count(*) FILTER (source_system <> 'libro oculto 2019') AS rows_after FROM corrected
UNION ALL
SELECT 'silver', count(*), count(*) FILTER (source_system = 'libro oculto 2019'),
       count(*) FILTER (source_system <> 'libro oculto 2019') FROM silver_t"""

GOLD_AFTER_CORRECTION_SQL = _CORRECTED + """,
cities AS (SELECT city, sum(quantity) AS units FROM silver_t GROUP BY city ORDER BY units DESC NULLS LAST, city ASC NULLS LAST LIMIT 10)
SELECT 'month' AS report, month AS position, CAST(NULL AS VARCHAR) AS city, CAST(sum(amount) AS DECIMAL(38,2)) AS value
FROM silver_t WHERE year = 2019 GROUP BY month
UNION ALL
SELECT 'city', CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, city ASC NULLS LAST) AS INTEGER), city, CAST(units AS DECIMAL(38,2))
FROM cities"""

STREAMED_MONTHLY_REVENUE_SQL = "WITH" + SILVER_FROM_RAW_SQL + """
SELECT year, month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM silver_t WHERE year IS NOT NULL GROUP BY year, month"""

REJECTED_LINES_SQL = "WITH" + silver_sql("sales_raw").replace(
    "  WHERE order_id IS NOT NULL AND product IS NOT NULL AND quantity_ordered IS NOT NULL\n"
    "    AND price_each IS NOT NULL AND order_date IS NOT NULL AND purchase_address IS NOT NULL\n"
    "    AND product <> 'Product'\n",
    "",
) + """,
tagged AS (
  SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, source_file,
    (order_id IS NULL OR product IS NULL OR quantity_ordered IS NULL OR price_each IS NULL
     OR order_date IS NULL OR purchase_address IS NULL) AS incomplete,
    coalesce(product = 'Product', false) AS header,
    quantity, price, order_ts, city, state
  FROM silver_t),
r AS (
  SELECT *, CASE WHEN incomplete OR header THEN
      list_filter([CASE WHEN incomplete THEN 'incomplete' END, CASE WHEN header THEN 'header' END],
                  lambda x: x IS NOT NULL)
    ELSE list_filter([CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN price IS NULL THEN 'price' END,
                      CASE WHEN order_ts IS NULL THEN 'date' END, CASE WHEN city IS NULL THEN 'city' END,
                      CASE WHEN state IS NULL THEN 'state' END], lambda x: x IS NOT NULL) END AS reasons
  FROM tagged)
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, source_file, reasons
FROM r WHERE len(reasons) > 0"""

CORRECTION_AUDIT_SQL = """
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address,
  CASE WHEN reason IS NULL THEN 'inserted' WHEN reason = 'known order' THEN 'skipped' ELSE 'dropped' END AS status, reason
FROM (
  SELECT *, CASE
    WHEN EXISTS (SELECT 1 FROM sales_raw r WHERE r.order_id = l.order_id) THEN 'known order'
    WHEN order_id IS NULL OR product IS NULL OR quantity_ordered IS NULL OR price_each IS NULL
      OR order_date IS NULL OR purchase_address IS NULL THEN 'incomplete'
    WHEN product = 'Product' THEN 'header' END AS reason
  FROM late_sales l)"""

REVENUE_RESTATEMENTS_SQL = "WITH" + SILVER_FROM_RAW_SQL + r""",
monthly AS (
  SELECT date_trunc('month', order_ts)::DATE AS sale_month, count(*) AS lines, coalesce(sum(amount), 0) AS added,
    try_strptime(regexp_extract(source_file, '^Sales_([0-9]{4}_[0-9]{2})_[0-9]+\.csv$', 1), '%Y_%m')::DATE AS file_month
  FROM silver_t WHERE year IS NOT NULL GROUP BY sale_month, file_month)
SELECT sale_month, file_month, lines, added::DECIMAL(38,2) AS added,
  (SELECT sum(e.added) FROM monthly e WHERE e.sale_month = m.sale_month AND e.file_month <= m.file_month)::DECIMAL(38,2) AS total
FROM monthly m WHERE file_month IS NOT NULL"""
