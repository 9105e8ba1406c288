"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.workspace import new_run_dir

#: White space between words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    and values made while writing (row numbers) stay the same.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id`` and ``text`` (NULL text: empty), whatever else ``df`` holds."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor


def in_blocks(df: DataFrame, key: str, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` written in ranges of ``key`` and ``order``, with the range's number as ``block``.

    A key with very many rows then spans several blocks.
    """
    return written(df.repartitionByRange(key, *order).withColumn("block", F.spark_partition_id()), name)


def running_totals(blocks: DataFrame, key: str, order: Sequence[Column], values: Mapping[str, Column]) -> DataFrame:
    """``blocks`` with the sum of each value over the key's rows up to and including the row.

    Sums run within each block. What the key's earlier blocks hold is added from
    a table with at most one row per block, so that it can be sent to all tasks.
    """
    named = blocks.withColumns(dict(values))
    totals = named.groupBy(key, "block").agg(*[F.sum(name).alias(f"before_{name}") for name in values])
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "block", *[F.sum(f"before_{n}").over(earlier).alias(f"before_{n}") for n in values]).dropna()
    within = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = named.withColumns({name: F.sum(name).over(within) for name in values})
    joined = summed.join(F.broadcast(before), [key, "block"], "left")
    full = {name: F.col(name) + F.coalesce(f"before_{name}", F.lit(0)) for name in values}
    return joined.withColumns(full).drop(*[f"before_{name}" for name in values])


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterable[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows, to bound memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Sorted batches cut anew so that rows with one value in the first column stay in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0)
        if held and held[-1].column(0)[-1] != key[0]:
            yield pa.concat_batches(held)
            held = []
        last = pc.index(key, key[-1]).as_py()
        if last:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
