"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that meet all its others in one task.
PART = 1000


def order_products(silver: DataFrame) -> DataFrame:
    """Distinct (order_id, product)."""
    return silver.select("order_id", "product").distinct()


def products_sold_together(items: DataFrame, orders: int, part: int = PART) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    ``items`` holds distinct (order_id, product) and ``orders`` is the number of
    distinct orders. One row per pair, product_a before product_b in code point
    order: the orders that hold both, those that hold each, and lift = orders
    with both x all orders / (orders with a x orders with b).

    An order with many products is split: its products are dealt into parts, and
    each part meets the order's products in a task of its own.
    """
    sizes = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")).filter("parts > 1")
    sized = items.join(sizes, "order_id", "left").fillna(1, ["parts"])
    dealt = sized.select(
        "order_id", F.col("product").alias("product_a"), F.pmod(F.xxhash64("product"), F.col("parts")).cast("int").alias("part")
    )
    met = sized.select(
        "order_id", F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    pairs = (
        dealt.join(met, ["order_id", "part"])
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    held = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(held.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(held.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b", (F.col("orders") * F.lit(float(orders)) / chance).alias("lift"))
    )


# --------------------------------------------------------------------------
# Expected result as DuckDB SQL over a table silver_t of cleaned sales; the tests compare the report with it.

PRODUCTS_SOLD_TOGETHER_SQL = """,
items AS (SELECT DISTINCT order_id, product FROM silver_t),
held AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN held a ON a.product = product_a JOIN held b ON b.product = product_b"""
