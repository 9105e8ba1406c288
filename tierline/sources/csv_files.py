"""Sales CSV files: a folder of monthly files with a header line.

Every value is read as text (no type inference). The header of every file is
checked against the expected names and order, and a file that differs makes
the read fail instead of shifting columns silently. Values may be quoted and then
hold separators, line breaks and doubled quotes, so each file is read by one task;
that suits monthly files, which are many and of moderate size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.sales_columns import normalized_names

# Header line of the monthly sales files, in file order.
SALES_HEADER = ["Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address"]


def text_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


#: Options for files with a checked header and standard quoting, for batch and streaming readers.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "columnPruning": False,  # the header is checked only where all columns are read
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "multiLine": True,
}


def csv_reader(spark: SparkSession, header: Sequence[str] = SALES_HEADER):
    """A CSV reader that takes the header line and checks it against ``header``."""
    return spark.read.schema(text_schema(header)).options(**CSV_OPTIONS)


def with_file_name(df: DataFrame, lower: bool = True) -> DataFrame:
    """Normalise column names and add ``source_file`` (the file's base name)."""
    names = normalized_names(df.columns, lower=lower)
    return df.select(
        *[F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, names)],
        F.col("_metadata.file_name").alias("source_file"),
    )


def read_sales_csv(
    spark: SparkSession, glob: str, header: Sequence[str] = SALES_HEADER
) -> DataFrame:
    """Every data line of every file matching ``glob``, values as text."""
    return with_file_name(csv_reader(spark, header).csv(glob))
