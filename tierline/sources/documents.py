"""Document collections exported as JSON lines.

A collection is a folder of JSON-lines files, one document per line. Fields
with NULL values are left out when writing. Dates in extended JSON form
(``{"$date": "..."}`` or ``{"$date": {"$numberLong": "..."}}``) are turned
into timestamps when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Timestamps are written with microseconds and offset, so they read back exactly.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_documents(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new JSON-lines collection (NULL fields omitted)."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", True)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .json(path)
    )


def _extended_date(raw: Column) -> Column:
    """Timestamp from extended-JSON date text, or from plain ISO text."""
    inner = F.get_json_object(raw, "$.$date")
    millis = F.coalesce(
        F.get_json_object(raw, "$.$date.$numberLong"),
        F.get_json_object(inner, "$.$numberLong"),
        F.when(inner.rlike(r"^-?[0-9]+$"), inner),
    ).try_cast("bigint")
    as_text = F.coalesce(inner, raw)
    return F.coalesce(
        F.timestamp_millis(millis),
        F.try_to_timestamp(as_text),
    )


def _is_date_struct(dt: T.DataType) -> bool:
    return isinstance(dt, T.StructType) and [f.name for f in dt.fields] == ["$date"]


def read_documents(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Read a JSON-lines collection with a declared schema, or an inferred one.

    With a declared schema, top-level timestamp fields are read as raw JSON
    text first so that both plain and extended dates parse; with an inferred
    schema, ``{"$date": ..}`` structs become timestamps. Missing fields are NULL.
    """
    if schema is None:
        df = spark.read.json(path)
        cols = []
        for f in df.schema.fields:
            if _is_date_struct(f.dataType):
                cols.append(_extended_date(F.to_json(F.col(f"`{f.name}`"))).alias(f.name))
            else:
                cols.append(F.col(f"`{f.name}`"))
        return df.select(*cols)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    date_fields = {f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
    read_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType(), True) if f.name in date_fields else f
            for f in schema.fields
        ]
    )
    df = spark.read.schema(read_schema).option("timestampFormat", TIMESTAMP_TEXT).json(path)
    return df.select(
        *[
            _extended_date(F.col(f"`{f.name}`")).alias(f.name)
            if f.name in date_fields
            else F.col(f"`{f.name}`")
            for f in schema.fields
        ]
    )
