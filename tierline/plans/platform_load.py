"""Whole load of the movie platform's tables, so that their rules hold between the loaded tables.

Tables are loaded parents first. A row is refused if it does not fit its
column types, if its key or a unique value is also held by another row, or if
it references a parent row that was not loaded. Further copies of a row are
refused as repeats. Refused rows are kept with their reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import integrity
from tierline.operators.platform import latest_ratings
from tierline.sources.tables import read_table
from tierline.sources.versioned import VersionedTable
from tierline.workspace import new_run_dir

#: Column rules of every platform table, in an order that loads parents before their children.
TARGETS: dict[str, list[integrity.ColumnRule]] = {
    "users": integrity.USERS_TARGET,
    **{name: integrity.PLATFORM_TARGETS[name] for name in ("contract_types", "movies", "profiles", "contracts", "movie_views")},
    "ratings": integrity.RATINGS_TARGET,
}
REASONS = ["misfits", "repeats", "conflicts", "orphans"]


def judged(rows: DataFrame, name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Distinct fitting ``rows`` with their number of ``copies`` and a ``reason`` (NULL: to be loaded).

    Keys held twice and references without a parent are found on grouped keys,
    so a very active user costs one row per task there.
    """
    columns = rows.columns
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    unique = [integrity.PRIMARY_KEYS[name], *([c] for t, c in integrity.UNIQUE_RULES if t == name)]
    for number, keys in enumerate(unique):
        taken = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        distinct = distinct.join(taken.select(*keys, F.lit(True).alias(f"conflict_{number}")), keys, "left")
    references = [r for r in integrity.REFERENCES if r.child == name]
    for number, reference in enumerate(references):
        keys = list(reference.child_columns)
        parents = loaded[reference.parent].select(*[F.col(p).alias(c) for p, c in zip(reference.parent_columns, keys)])
        missing = rows.select(*keys).dropna().distinct().join(parents, keys, "left_anti")
        distinct = distinct.join(missing.withColumn(f"orphan_{number}", F.lit(True)), keys, "left")
    conflict = F.coalesce(*[F.col(f"conflict_{k}") for k in range(len(unique))], F.lit(False))
    orphan = F.coalesce(*[F.col(f"orphan_{k}") for k in range(len(references))], F.lit(False))
    return distinct.select(*columns, "copies", F.when(conflict, "conflicts").when(orphan, "orphans").alias("reason"))


def load_platform(spark: SparkSession, given: dict[str, DataFrame], root: str) -> DataFrame:
    """Load the tables below ``root``, replacing earlier ones; returns the counts of every table.

    ``root``/<table> holds the loaded rows in their target types and
    ``root``/rejects every refused row as JSON text, with the table, the reason,
    the failed column rules of misfits, and how many copies were refused.
    Each write is a new version.
    """
    work = new_run_dir(spark, "platform_load")
    loaded: dict[str, DataFrame] = {}
    refused, counts = [], []
    for name, rules in TARGETS.items():
        fitting, misfits = integrity.split_by_type(given[name], rules)
        judged(fitting, name, loaded).write.parquet(f"{work}/{name}")
        found = spark.read.schema(fitting.schema.add("copies", "long").add("reason", "string")).parquet(f"{work}/{name}")
        table = VersionedTable(spark, f"{root.rstrip('/')}/{name}")
        version = table.overwrite(found.filter("reason IS NULL").select(*fitting.columns), operation="LOAD")
        loaded[name] = table.read(version)

        as_text = F.to_json(F.struct(*fitting.columns), {"ignoreNullFields": "false"}).alias("row")
        none = F.array().cast("array<string>")
        copies = [(F.lit("repeats"), F.col("copies") - 1), (F.col("reason"), F.lit(1).cast("long"))]
        parts = F.explode(F.array(*[F.struct(reason.alias("reason"), n.alias("copies")) for reason, n in copies])).alias("part")
        refused += [
            misfits.select(F.lit(name).alias("table_name"), F.lit("misfits").alias("reason"), F.col("reasons").alias("rules"), F.lit(1).cast("long").alias("copies"), as_text),
            found.select("*", parts)
            .filter("part.reason IS NOT NULL AND part.copies > 0")
            .select(F.lit(name).alias("table_name"), "part.reason", none.alias("rules"), "part.copies", as_text),
        ]
        counts.append(loaded[name].agg(F.lit(name).alias("table_name"), F.lit("loaded").alias("reason"), F.count(F.lit(1)).alias("copies")))
    rejects = VersionedTable(spark, f"{root.rstrip('/')}/rejects")
    version = rejects.overwrite(reduce(DataFrame.unionByName, refused), operation="LOAD")
    counts.append(rejects.read(version).select("table_name", "reason", "copies"))
    rows = reduce(DataFrame.unionByName, counts)
    by_reason = [F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("copies"))), F.lit(0)).alias(r) for r in (*REASONS, "loaded")]
    return rows.groupBy("table_name").agg(F.sum("copies").alias("rows_read"), *by_reason)


def platform_database_load_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all platform tables below ``root`` (default: a fresh folder), from the current ratings and the other tables as given."""
    given = {name: read_table(spark, data_dir, name) for name in TARGETS}
    given["ratings"] = latest_ratings(given["ratings"])
    return load_platform(spark, given, root or f"{new_run_dir(spark, 'platform_database')}/tables")
