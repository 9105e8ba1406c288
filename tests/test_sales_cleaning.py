"""Cleaning rules of the sales layers, on small files and rows built here."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.plans import plan_text
from tierline.functions.sales_columns import (
    address_city,
    address_state,
    normalized_names,
    parse_decimal,
    parse_integer,
    parse_order_ts,
)
from tierline.operators import sales as ops
from tierline.plans.sales_pipeline import bronze_rows
from tierline.sources.csv_files import read_sales_csv

# An invented sales file with every kind of junk line the cleaning must handle.
EDGE_FILE = """Order ID,Product,Quantity Ordered,Price-Each,Order Date,Purchase Address
1,Lamp,2,10.50,01/05/19 09:00,"1 Oak St, Reno, NV 89501"
1,Bulb,4,1.25,01/05/19 09:00,"1 Oak St,Reno,NV 89501"
,,,,,
Order ID,Product,Quantity Ordered,Price-Each,Order Date,Purchase Address
2,Desk,1,200,02/10/19 13:30,"2 Elm St, Salem, OR 97301"
3,Desk,3,200,01/01/20 00:10,"3 Ash St, Salem, MA 01970"
4,Lamp,4,10.50,not a date,"4 Fir St, Boise, ID 83702"
5,Lamp,two,10.50,03/01/19 08:00,"5 Yew St, Boise, ID 83702"
6,Bulb,1,1.25,2019-02-11 10:00:00,no commas here
7,Bulb,9,,02/12/19 10:00,"7 Oak St, Reno, NV 89501"
"""
EDGE_HEADER = ["Order ID", "Product", "Quantity Ordered", "Price-Each", "Order Date", "Purchase Address"]
LOAD_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def edge_bronze(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("salesdata")
    (folder / "Sales_2019_01_1.csv").write_text(EDGE_FILE)
    raw = read_sales_csv(spark, os.path.join(str(folder), "*.csv"), header=EDGE_HEADER)
    return bronze_rows(raw, LOAD_TIME)


def test_bronze_keeps_every_line(edge_bronze):
    assert edge_bronze.count() == 10
    assert edge_bronze.filter(F.col("product") == "Product").count() == 1


def test_silver_drops_incomplete_and_header_lines(edge_bronze):
    silver = ops.clean_sales(edge_bronze)
    assert silver.count() == 7
    assert sorted(r.order_id for r in silver.collect()) == ["1", "1", "2", "3", "4", "5", "6"]


def test_monthly_revenue_of_edge_file(edge_bronze):
    report = ops.monthly_revenue(ops.clean_sales(edge_bronze), 2019).collect()
    assert [(r.month, r.revenue) for r in report] == [
        (1, Decimal("26.00")),
        (2, Decimal("201.25")),
        (3, None),
    ]


def test_top_cities_of_edge_file(edge_bronze):
    report = ops.top_cities(ops.clean_sales(edge_bronze), 10).collect()
    assert [(r.rank, r.city, r.units) for r in report] == [
        (1, "Reno", 6),
        (2, "Boise", 4),
        (3, "Salem", 4),
        (4, None, 1),
    ]


def test_rejected_lines_give_reasons(edge_bronze):
    rows = {(r.order_id, tuple(r.reasons)) for r in ops.rejected_lines(edge_bronze).collect()}
    assert (None, ("incomplete",)) in rows
    assert ("Order ID", ("header",)) in rows
    assert ("7", ("incomplete",)) in rows
    assert ("4", ("date",)) in rows
    assert ("5", ("quantity",)) in rows
    assert ("6", ("city", "state")) in rows


@pytest.mark.parametrize(
    "text, expected",
    [("3", 3), (" 3 ", 3), ("3 ", 3), ("-1", -1), ("+2", 2), ("two", None), ("1.5", None),
     ("1e1", None), ("３", None), ("\t3", None), ("", None), (None, None), ("99999999999", None)],
)
def test_parse_integer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_integer(F.col("t")).alias("v")).first().v == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12.49", Decimal("12.49")), ("  84.50", Decimal("84.50")), ("200", Decimal("200.00")),
     ("0", Decimal("0.00")), ("$12.49", None), ("12,49", None), ("N/A", None), ("", None)],
)
def test_parse_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_decimal(F.col("t")).alias("v")).first().v == expected


@pytest.mark.parametrize(
    "text, expected",
    [("01/17/18 09:01", dt.datetime(2018, 1, 17, 9, 1)),
     ("2019-02-11 10:00:00", dt.datetime(2019, 2, 11, 10, 0)),
     ("01/13/2018 14:20", None), ("1/5/19 9:00", None), ("02/30/19 10:00", None),
     ("not a date", None), ("13/01/19 10:00", None)],
)
def test_parse_order_ts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.date_format(parse_order_ts(F.col("t")), "yyyy-MM-dd HH:mm").alias("v")).first().v
    assert got == (expected.strftime("%Y-%m-%d %H:%M") if expected else None)


@pytest.mark.parametrize(
    "address, city, state",
    [("350 Chestnut St, Eastmere, LR 30230", "Eastmere", "LR"),
     ("350 Chestnut St,Eastmere,LR 30230", "Eastmere", "LR"),
     ("  350 Chestnut St,  Eastmere  ,   LR 30230  ", "Eastmere", "LR"),
     ("\t350 Chestnut St, Eastmere, LR 30230\t", "Eastmere", "LR"),
     ("PO Box 12", None, None),
     ("1 Rue, Castellón de Arriba, JW 20769", "Castellón de Arriba", "JW")],
)
def test_address_parts(spark, address, city, state):
    df = spark.createDataFrame([(address,)], "a string")
    row = df.select(address_city(F.col("a")).alias("c"), address_state(F.col("a")).alias("s")).first()
    assert (row.c, row.s) == (city, state)


def test_normalized_names_reject_collisions():
    assert normalized_names(["Order ID", "Price-Each"]) == ["Order_ID", "Price_Each"]
    with pytest.raises(ValueError):
        normalized_names(["a b", "A_B"])


def test_no_python_in_the_silver_plan(spark, sf_small):
    from tierline.plans.sales_jobs import silver_plan

    from tests.plans import plan_text

    plan = plan_text(ops.monthly_revenue(silver_plan(spark, sf_small)))
    assert "Python" not in plan
    assert "HashAggregate" in plan


def test_repeated_lines_are_counted_in_small_parts(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "a"), (None, None), (None, None), ("2", "a")], "order_id string, product string")
    found = ops.repeated_lines(lines, ["order_id", "product"])
    first_count = plan_text(found, "simple").split("partial_count", 1)[1]
    assert "REPARTITION_BY_COL" in first_count
    assert {tuple(r) for r in found.collect()} == {("1", "a", 2), (None, None, 2)}
