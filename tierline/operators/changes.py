"""Table changes expressed as joins: insert-missing merges and report diffs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_to_target(source: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Source rows with the target's columns, order and types.

    Every target column must exist in the source; extra source columns are an
    error too, so a misspelt name never disappears silently.
    """
    missing = [f.name for f in target_schema if f.name not in source.columns]
    extra = [c for c in source.columns if c not in target_schema.fieldNames()]
    if missing or extra:
        raise ValueError(f"source does not fit the target: missing {missing}, extra {extra}")
    return source.select(
        *[_cast(F.col(f.name), source.schema[f.name].dataType, f.dataType).alias(f.name) for f in target_schema]
    )


def _cast(value: Column, given: T.DataType, wanted: T.DataType) -> Column:
    """``value`` as ``wanted``; large numbers become plain digits, not exponents."""
    if not (isinstance(given, (T.DoubleType, T.FloatType)) and isinstance(wanted, T.StringType)):
        return value.cast(wanted)
    text = value.cast("string")
    plain = F.regexp_replace(value.try_cast("decimal(38,10)").cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def rows_missing_from(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Source rows whose key matches no target row (insert-only merge).

    Rows with a NULL key part never match and are always kept; source rows
    sharing a key are all kept. The target is reduced to the source's own keys
    with a semi join first, so only matching keys (not the whole target) reach
    the anti join; the planner is free to broadcast the small key list.
    """
    source_keys = source.select(*keys).dropna().distinct()
    present = target.select(*keys).join(source_keys, list(keys), "left_semi").distinct()
    return source.join(present, list(keys), "left_anti").select(*source.columns)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that the two tables hold in different numbers, with ``copies_before`` and ``copies_after``.

    Rows are the same if all columns are, NULL equal to NULL; no key is needed.
    Both tables are counted in one aggregation. A changed row appears as one
    row lost and one gained. Columns must be of types that can be grouped.
    """
    columns = before.columns
    sides = [(before, 1, 0), (after.select(*columns), 0, 1)]
    held = reduce(
        DataFrame.unionByName, [df.withColumns({"copies_before": F.lit(b), "copies_after": F.lit(a)}) for df, b, a in sides]
    )
    counted = held.groupBy(*columns).agg(*[F.sum(c).alias(c) for c in ("copies_before", "copies_after")])
    return counted.filter(F.col("copies_before") != F.col("copies_after"))


def compare_reports(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    value: str,
    before_name: str,
    after_name: str,
    change_name: str = "change",
) -> DataFrame:
    """Full outer join of two reports on ``keys`` (NULL keys match each other)."""
    b = before.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col(value).alias(before_name))
    a = after.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col(value).alias(after_name))
    cond = None
    for k in keys:
        c = F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}"))
        cond = c if cond is None else (cond & c)
    joined = b.join(a, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"_b_{k}"), F.col(f"_a_{k}")).alias(k) for k in keys],
        F.col(before_name),
        F.col(after_name),
        (F.col(after_name) - F.col(before_name)).cast(before.schema[value].dataType).alias(change_name),
    )
