"""Reads of the given Parquet tables and hand-written rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierline.sources.filesystem import is_file


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) below ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` read as a stream of its files (a folder or a single file).

    New files that land in a table folder are picked up as new input, all at
    once unless ``files_per_batch`` limits them.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        parent, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(parent)
    return reader.parquet(path)


def from_records(
    spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str
) -> DataFrame:
    """A small table from literal rows with a declared schema (e.g. a correction batch)."""
    return spark.createDataFrame(list(rows), schema)
