"""Every state that rows had in successive dumps of a table, with the dumps that held it.

The history is a versioned table of changes: a row with all its values, the
number of a dump, and whether the row appears with that dump or is gone from
it. A new dump adds its changes only, so what is written grows with the changes
and not with the table. Rows are compared in all columns, NULL equal to NULL;
copies of a row count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.sources.versioned import VersionedTable


def take_in_dump(history: VersionedTable, dump: DataFrame, number: int) -> int:
    """Add dump ``number`` (from 1, in order) to ``history``; returns the version.

    A dump that was taken in already changes nothing, also after a stop.
    """
    done = history.find_version(dump=str(number))
    if done is not None:
        return done
    newest = int(history.parameters()["dump"]) if history.exists() else 0
    if number != newest + 1:
        raise ValueError(f"dump {number} cannot follow dump {newest}")
    given = dump.select(*dump.columns, F.lit(None).cast("struct<dump: int, present: boolean>").alias("last"), F.lit(True).alias("given"))
    if history.exists():
        held = history.read().select(*dump.columns, F.struct("dump", "present").alias("last"), F.lit(False).alias("given"))
        given = given.unionByName(held)
    changes = (
        given.groupBy(*dump.columns)
        .agg(F.max("last").alias("last"), F.max("given").alias("present"))
        .filter(F.col("present") != F.coalesce("last.present", F.lit(False)))
        .select(*dump.columns, F.lit(number).alias("dump"), "present")
    )
    return history.append(changes, operation="DUMP", parameters={"dump": number})


def dump_states(history: VersionedTable) -> DataFrame:
    """Each state with first_dump and last_dump of every unbroken run of dumps that hold it.

    ``last_dump`` is NULL if the newest dump holds the state.
    """
    changes = history.read()
    columns = [c for c in changes.columns if c not in ("dump", "present")]
    gone = F.lead("dump").over(Window.partitionBy(*columns).orderBy("dump"))
    return (
        changes.withColumn("gone", gone)
        .filter("present")
        .select(*columns, F.col("dump").alias("first_dump"), (F.col("gone") - 1).alias("last_dump"))
    )
