"""Sources and sinks: CSV folders, JSON documents, JDBC, named tables."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tierline.operators import shop
from tierline.plans.sales_pipeline import SalesLake
from tierline.sources.csv_files import SALES_HEADER, read_sales_csv
from tierline.sources.documents import read_documents, write_documents
from tierline.sources.tables import read_table
from tierline.sources.versioned import VersionedTable
from tierline.streaming.jobs import stream_sales_files_to_bronze

HEADER = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address\n"


def test_csv_folder_keeps_repeated_headers_as_data(spark, scratch_dir):
    # Made-up sales files for the test, with a repeated header and a blank line.
    (open(os.path.join(scratch_dir, "Sales_2019_01_1.csv"), "w")).write(
        HEADER + '1,Lamp,2,10.50,01/05/19 09:00,"1 Oak St, Reno, NV 89501"\n' + HEADER + ",,,,,\n"
    )
    (open(os.path.join(scratch_dir, "Sales_2019_02_1.csv"), "w")).write(
        HEADER + '2,Desk,1,200,02/10/19 13:30,"2 Elm St, Salem, OR 97301"\n'
    )
    df = read_sales_csv(spark, os.path.join(scratch_dir, "*.csv"))
    assert df.columns == [
        "order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address", "source_file",
    ]
    rows = sorted(((r.source_file, r.order_id) for r in df.collect()), key=repr)
    assert rows == sorted([("Sales_2019_01_1.csv", None), ("Sales_2019_01_1.csv", "1"),
                           ("Sales_2019_01_1.csv", "Order ID"), ("Sales_2019_02_1.csv", "2")], key=repr)


def test_csv_values_with_quotes_line_breaks_and_backslashes(spark, scratch_dir):
    # Made-up products whose values need quoting.
    products = ['34" Monitor, wide', "two\nlines", "ends in a backslash\\", '"', '\\"', " padded ", "plain", 'a","b']
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    with open(os.path.join(folder, "Sales_2019_01_1.csv"), "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(SALES_HEADER)
        writer.writerows([k, product, 1, "2.50", "01/05/19 09:00", "1 Oak St, Reno, NV 89501"] for k, product in enumerate(products))
    read = read_sales_csv(spark, f"{folder}/*.csv").orderBy(F.col("order_id").cast("int"))
    assert [r.product for r in read.collect()] == products
    lake = SalesLake(spark, f"{scratch_dir}/lake")
    stream_sales_files_to_bronze(spark, folder, lake, f"{scratch_dir}/checkpoint")
    assert sorted(r.product for r in lake.bronze.read().collect()) == sorted(products)


def test_csv_with_another_header_fails(spark, scratch_dir):
    # A made-up file whose header has two columns swapped.
    (open(os.path.join(scratch_dir, "Sales_2019_03_1.csv"), "w")).write(
        "Product,Order ID,Quantity Ordered,Price Each,Order Date,Purchase Address\nLamp,1,2,1,x,y\n"
    )
    with pytest.raises(Exception):
        read_sales_csv(spark, os.path.join(scratch_dir, "*.csv")).collect()


def test_documents_round_trip_with_extended_dates(spark, scratch_dir):
    path = os.path.join(scratch_dir, "docs")
    os.makedirs(path)
    # Invented documents in the export's extended JSON form.
    lines = [
        {"_id": 1, "nombre": "Ana Muñoz", "email": "ána@x.org", "fecha": {"$date": "2024-03-01T10:00:00Z"}},
        {"_id": 2, "nombre": "Bo", "fecha": {"$date": {"$numberLong": "1704067200000"}}},
        {"_id": 3, "nombre": "Cy", "fecha": "2024-05-01 08:30:00"},
    ]
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write("\n".join(json.dumps(x, ensure_ascii=False) for x in lines))
    declared = read_documents(spark, path, "`_id` bigint, nombre string, email string, fecha timestamp")
    got = {r["_id"]: (r.nombre, r.email, r.fecha) for r in declared.collect()}
    assert got[1] == ("Ana Muñoz", "ána@x.org", dt.datetime(2024, 3, 1, 10, 0))
    assert got[2][1] is None and got[2][2] == dt.datetime(2024, 1, 1, 0, 0)
    assert got[3][2] == dt.datetime(2024, 5, 1, 8, 30)
    extended_only = os.path.join(scratch_dir, "docs_extended")
    os.makedirs(extended_only)
    with open(os.path.join(extended_only, "part-0.json"), "w") as f:
        f.write("\n".join(json.dumps(x, ensure_ascii=False) for x in lines[:2]))
    inferred = read_documents(spark, extended_only)
    assert dict(inferred.dtypes)["fecha"] == "timestamp"
    assert {r["_id"]: r.fecha for r in inferred.collect()} == {
        1: dt.datetime(2024, 3, 1, 10, 0), 2: dt.datetime(2024, 1, 1, 0, 0)
    }


def test_nested_customer_documents_flatten_back(spark, sf_small, scratch_dir):
    customers = read_table(spark, sf_small, "shop_customers")
    orders = read_table(spark, sf_small, "shop_orders")
    docs = shop.nest_orders_in_customers(customers, orders)
    path = os.path.join(scratch_dir, "clientes")
    write_documents(docs, path)
    back = read_documents(spark, path, docs.schema)
    assert back.count() == customers.count()
    flat = sorted(map(tuple, shop.flatten_customer_orders(back).collect()), key=repr)
    known = orders.join(customers.select(F.col("_id").alias("cliente_id")), "cliente_id", "left_semi")
    expected = sorted(map(tuple, known.select("_id", "cliente_id", "productos", "total", "fecha").collect()), key=repr)
    assert flat == expected
    ids = [p["_id"] for r in back.collect() for p in r.pedidos]
    assert len(ids) == len(set(ids))


def test_named_table_shows_the_copied_rows(spark, sf_small, scratch_dir):
    movies = read_table(spark, sf_small, "movies")
    t = VersionedTable(spark, os.path.join(scratch_dir, "movies"))
    t.overwrite(movies)
    t.register("movies_named_src_test")
    got = spark.sql("SELECT * FROM movies_named_src_test")
    assert got.dtypes == movies.dtypes
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, movies.collect()), key=repr)


def test_a_wrong_header_fails_whatever_is_read(spark, scratch_dir):
    names = [*SALES_HEADER[:4], SALES_HEADER[5], SALES_HEADER[4]]
    with open(os.path.join(scratch_dir, "Sales_May_2019.csv"), "w") as file:
        file.write(",".join(names) + "\n1,Pen,1,2.0,Oak St,01/17/19 09:01\n")
    found = read_sales_csv(spark, scratch_dir)
    for read in (found, found.select("product")):
        with pytest.raises(Exception):
            read.collect()
    with pytest.raises(Exception):
        found.count()
