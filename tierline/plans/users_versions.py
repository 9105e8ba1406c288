"""The users table kept as a versioned table: named, updated twice, read back.

Version 0 stores users as given. Version 1 lower-cases and trims emails
through SQL on the registered name; version 2 fills missing registration dates
through the table API on its path. Old versions stay readable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources.tables import read_table
from tierline.sources.versioned import VersionedTable
from tierline.workspace import new_run_dir


def sql_update(
    spark: SparkSession,
    table: VersionedTable,
    name: str,
    assignments: Mapping[str, str],
    where: str,
) -> int:
    """Apply ``SET col = expr ... WHERE where`` through SQL on the registered name.

    The new rows are one SELECT over the name, with every assignment guarded by
    the predicate, so all expressions see the old row and a NULL predicate
    changes nothing. They are stored as a new version.
    """
    current = spark.table(name)
    cols = []
    for field in current.schema:
        if field.name in assignments:
            cols.append(
                f"CASE WHEN ({where}) THEN CAST(({assignments[field.name]}) AS "
                f"{field.dataType.simpleString()}) ELSE `{field.name}` END AS `{field.name}`"
            )
        else:
            cols.append(f"`{field.name}`")
    new_rows = spark.sql(f"SELECT {', '.join(cols)} FROM {name}")
    params = {"predicate": where, **{f"set.{k}": v for k, v in assignments.items()}}
    return table.overwrite(new_rows, operation="UPDATE", parameters=params)


def store_and_update_users(spark: SparkSession, users: DataFrame, root: str) -> tuple[VersionedTable, str]:
    """Versions 0, 1 and 2 of the users table below ``root``; returns it and its name."""
    table = VersionedTable(spark, f"{root}/users")
    name = "users_" + root.rstrip("/").rsplit("-", 1)[-1]
    table.overwrite(users, operation="WRITE")
    table.register(name)
    sql_update(
        spark,
        table,
        name,
        {"email": "lower(trim(email))"},
        "email <> lower(trim(email))",
    )
    table.update("registration_date IS NULL", {"registration_date": "DATE '2022-01-01'"})
    return table, name


def users_versioned_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, name = store_and_update_users(
        spark, read_table(spark, data_dir, "users"), new_run_dir(spark, "users_versions")
    )
    return spark.table(name)


def users_read_version_job(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    table, _ = store_and_update_users(
        spark, read_table(spark, data_dir, "users"), new_run_dir(spark, "users_time_travel")
    )
    return table.read(version)


def users_table_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = store_and_update_users(
        spark, read_table(spark, data_dir, "users"), new_run_dir(spark, "users_history")
    )
    return table.history().select("version", "operation", "rows_written", "committed_at").orderBy(
        F.desc("version")
    )
