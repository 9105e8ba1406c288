"""Shop document collections: customers, products and order documents.

Order documents hold an array of product ids. Arrays are flattened with
``posexplode`` and joined to the product catalog; per-order and per-customer
results are then plain aggregations, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_FIELDS = ["_id", "productos", "total", "fecha"]

# Money is summed as exact decimals and turned into a double once, so a sum
# does not depend on how rows were split over tasks.
EXACT = "decimal(38,10)"


def _exact_sum(c: str):
    return F.sum(F.col(c).cast(EXACT)).cast("double")


def order_product_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per listed product of each order, with the product's name and price."""
    lines = orders.select(
        F.col("_id").alias("order_id"), F.posexplode("productos").alias("position", "product_id")
    )
    catalog = products.select(F.col("_id").alias("product_id"), "nombre", "precio")
    return lines.join(catalog, "product_id", "left").select(
        "order_id", F.col("position").cast("int").alias("position"), "product_id", "nombre", "precio"
    )


def order_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Stored total next to the total computed from the listed products' prices.

    The computed total is 0 for an empty list and NULL when the list is NULL
    or names a product that is missing or has no price.
    """
    lines = order_product_lines(orders, products)
    per_order = lines.groupBy("order_id").agg(
        _exact_sum("precio").alias("listed_sum"),
        F.count(F.when(F.col("precio").isNull(), 1)).alias("unpriced"),
    )
    joined = orders.select("_id", "total", "productos").join(
        per_order, orders["_id"] == per_order["order_id"], "left"
    )
    computed = (
        F.when(F.col("productos").isNull(), F.lit(None).cast("double"))
        .when(F.size("productos") == 0, F.lit(0.0))
        .when(F.col("unpriced") > 0, F.lit(None).cast("double"))
        .otherwise(F.col("listed_sum"))
    )
    return joined.select("_id", "total", computed.alias("computed_total"))


def order_total_mismatches(orders: DataFrame, products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    t = order_totals(orders, products)
    diff = F.col("total") - F.col("computed_total")
    return t.filter(
        F.col("total").isNull() | F.col("computed_total").isNull() | (F.abs(diff) > tolerance)
    ).select("_id", "total", "computed_total", diff.alias("diff"))


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    per_customer = orders.filter(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _exact_sum("total").alias("spend"),
        F.min("fecha").alias("first_order"),
        F.max("fecha").alias("last_order"),
    )
    return customers.select("_id", "nombre").join(
        per_customer, customers["_id"] == per_customer["cliente_id"], "left"
    ).select(
        "_id",
        "nombre",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "spend",
        "first_order",
        "last_order",
    )


def orders_missing_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    ids = customers.select(F.col("_id").alias("cliente_id"))
    return (
        orders.filter(F.col("cliente_id").isNotNull())
        .select("_id", "cliente_id")
        .join(ids, "cliente_id", "left_anti")
        .select("_id", "cliente_id")
    )


def nest_orders_in_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer documents with their orders embedded, sorted by order id.

    Orders are grouped by customer id first (a partial aggregate), then the
    one-row-per-customer result is joined to the customers.
    """
    nested = (
        orders.filter(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(F.array_sort(F.collect_list(F.struct(*ORDER_FIELDS))).alias("pedidos"))
    )
    order_type = nested.schema["pedidos"].dataType
    return customers.join(nested, customers["_id"] == nested["cliente_id"], "left").select(
        *customers.columns,
        F.coalesce(F.col("pedidos"), F.array().cast(order_type)).alias("pedidos"),
    )


def flatten_customer_orders(documents: DataFrame) -> DataFrame:
    """The orders embedded in customer documents, one row per order."""
    return documents.select(
        F.col("_id").alias("cliente_id"), F.explode("pedidos").alias("o")
    ).select(
        F.col("o._id").alias("_id"), "cliente_id", "o.productos", "o.total", "o.fecha"
    )


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL over the given collections; the tests compare the jobs with them.

_LINES_SQL = """
l AS (SELECT _id AS order_id, CAST(generate_subscripts(productos, 1) - 1 AS INTEGER) AS position,
             unnest(productos) AS product_id
      FROM shop_orders WHERE productos IS NOT NULL)"""

ORDER_PRODUCT_LINES_SQL = "WITH" + _LINES_SQL + """
SELECT l.order_id, l.position, l.product_id, p.nombre, p.precio
FROM l LEFT JOIN shop_products p ON p._id = l.product_id"""

ORDER_TOTAL_CHECK_SQL = "WITH" + _LINES_SQL + """,
agg AS (SELECT l.order_id, CAST(sum(CAST(p.precio AS DECIMAL(38,10))) AS DOUBLE) AS s, count(*) FILTER (WHERE p.precio IS NULL) AS unpriced
        FROM l LEFT JOIN shop_products p ON p._id = l.product_id GROUP BY l.order_id),
c AS (SELECT o._id, o.total,
             CASE WHEN o.productos IS NULL THEN NULL
                  WHEN len(o.productos) = 0 THEN 0.0
                  WHEN agg.unpriced > 0 THEN NULL
                  ELSE agg.s END AS computed_total
      FROM shop_orders o LEFT JOIN agg ON agg.order_id = o._id)
SELECT _id, total, computed_total, total - computed_total AS diff FROM c
WHERE total IS NULL OR computed_total IS NULL OR abs(total - computed_total) > 0.005"""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH a AS (SELECT cliente_id, count(*) AS n, CAST(sum(CAST(total AS DECIMAL(38,10))) AS DOUBLE) AS s, min(fecha) AS f, max(fecha) AS l
           FROM shop_orders WHERE cliente_id IS NOT NULL GROUP BY 1)
SELECT c._id, c.nombre, coalesce(a.n, 0) AS orders, a.s AS spend, a.f AS first_order, a.l AS last_order
FROM shop_customers c LEFT JOIN a ON a.cliente_id = c._id"""

ORDERS_MISSING_CUSTOMER_SQL = """
SELECT _id, cliente_id FROM shop_orders o
WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c._id = o.cliente_id)"""

CUSTOMERS_AS_GIVEN_SQL = "SELECT _id, nombre, email, direccion FROM shop_customers"
