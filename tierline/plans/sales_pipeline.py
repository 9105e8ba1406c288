"""The sales lake: bronze, silver and gold tables and the jobs between them.

Each layer reads the stored layer before it, at a version fixed when the read
is made, and every write returns the version it committed. Steps record a
``run`` id and a ``step`` name in the table history; started again with the
same run id, a job reuses the versions it already committed instead of
writing them twice, so a run that stopped half way finishes with the same
contents as one that never stopped.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.sales_columns import (
    FIRST_LOAD_LABEL,
    LATE_BATCH_LABEL,
    normalize_names,
    stamp_lineage,
)
from tierline.operators.changes import cast_to_target, rows_missing_from
from tierline.operators.sales import (
    BRONZE_COLUMNS,
    RAW_COLUMNS,
    added_sums,
    clean_sales,
    monthly_revenue,
    monthly_revenue_from_sums,
    report_sums,
    top_cities,
    top_cities_from_sums,
)
from tierline.sources.versioned import VersionedTable, replace_named_table


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


@dataclass
class SalesLake:
    """The folders and names of one sales lake below ``root``."""

    spark: SparkSession
    root: str
    monthly_table_name: str = "gold_monthly_revenue"
    cities_table_name: str = "gold_top_cities"
    report_year: int = 2019
    top_k: int = 10
    bronze: VersionedTable = field(init=False)
    silver: VersionedTable = field(init=False)
    gold_monthly: VersionedTable = field(init=False)
    gold_cities: VersionedTable = field(init=False)
    gold_sums: VersionedTable = field(init=False)

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.bronze = VersionedTable(self.spark, f"{r}/bronze/sales")
        self.silver = VersionedTable(self.spark, f"{r}/silver/sales")
        self.gold_monthly = VersionedTable(self.spark, f"{r}/gold/monthly_revenue")
        self.gold_cities = VersionedTable(self.spark, f"{r}/gold/top_cities")
        self.gold_sums = VersionedTable(self.spark, f"{r}/gold/sums")
        self.named_location = f"{r}/named"


def _step(table: VersionedTable, run_id: str | None, step: str) -> int | None:
    if run_id is None:
        return None
    return table.find_version(run=run_id, step=step)


def _params(run_id: str | None, step: str, **extra) -> dict[str, str]:
    p = {"step": step, **{k: str(v) for k, v in extra.items()}}
    if run_id is not None:
        p["run"] = run_id
    return p


def rows_labelled(table: VersionedTable, label: str, version: int | None = None) -> DataFrame:
    """The rows of source ``label`` in ``table``.

    The history records of most writes that they hold one source only. Such a
    write is read whole or not at all; only the others are filtered.
    """
    known = {v: table.parameters(v).get("only_label") for v in table.writes(version)}
    own = table.read_writes([v for v, only in known.items() if only == label], version)
    mixed = [v for v, only in known.items() if only is None]
    if not mixed:
        return own
    return own.unionByName(table.read_writes(mixed, version).filter(F.col("source_system") == label))


def bronze_rows(raw: DataFrame, load_time, label: str = FIRST_LOAD_LABEL) -> DataFrame:
    """Raw lines as bronze rows: names normalised, lineage stamped, nothing dropped."""
    df = normalize_names(raw)
    return stamp_lineage(df, load_time, label).select(*BRONZE_COLUMNS)


def ingest_bronze(
    lake: SalesLake, raw: DataFrame, load_time=None, run_id: str | None = None
) -> int:
    """Land every raw line in bronze as a new (whole-table) version."""
    done = _step(lake.bronze, run_id, "bronze")
    if done is not None:
        return done
    load_time = load_time or utc_now()
    return lake.bronze.overwrite(
        bronze_rows(raw, load_time),
        operation="WRITE",
        parameters=_params(run_id, "bronze", only_label=FIRST_LOAD_LABEL),
    )


def build_silver(
    lake: SalesLake, bronze_version: int | None = None, run_id: str | None = None
) -> int:
    """Clean a stored bronze version into silver, partitioned by year."""
    done = _step(lake.silver, run_id, "silver")
    if done is not None:
        return done
    bv = lake.bronze.latest_version() if bronze_version is None else bronze_version
    silver = clean_sales(lake.bronze.read(bv))
    labels = {lake.bronze.parameters(v).get("only_label") for v in lake.bronze.writes(bv)}
    one_source = {"only_label": labels.pop()} if len(labels) == 1 and None not in labels else {}
    return lake.silver.overwrite(
        silver,
        partition_by=["year"],
        operation="WRITE",
        parameters=_params(run_id, "silver", bronze_version=bv, **one_source),
    )


def publish_gold(
    lake: SalesLake, silver_version: int | None = None, run_id: str | None = None,
    step: str = "gold",
) -> tuple[int, int]:
    """Write both gold reports by path and point both named tables at the newest reports."""
    sv = lake.silver.latest_version() if silver_version is None else silver_version
    silver = lake.silver.read(sv)
    mv = _step(lake.gold_monthly, run_id, step)
    if mv is None:
        report = monthly_revenue(silver, lake.report_year).coalesce(1)
        mv = lake.gold_monthly.overwrite(
            report, parameters=_params(run_id, step, silver_version=sv, year=lake.report_year)
        )
    cv = _step(lake.gold_cities, run_id, step)
    if cv is None:
        report = top_cities(silver, lake.top_k).coalesce(1)
        cv = lake.gold_cities.overwrite(
            report, parameters=_params(run_id, step, silver_version=sv, k=lake.top_k)
        )
    replace_named_table(lake.gold_monthly.read(), lake.monthly_table_name, lake.named_location)
    replace_named_table(lake.gold_cities.read(), lake.cities_table_name, lake.named_location)
    return mv, cv


def run_first_load(
    lake: SalesLake, raw: DataFrame, load_time=None, run_id: str | None = None
) -> dict[str, int]:
    """Raw lines -> bronze -> silver -> both gold reports."""
    run_id = run_id or uuid.uuid4().hex
    bv = ingest_bronze(lake, raw, load_time, run_id)
    sv = build_silver(lake, bv, run_id)
    mv, cv = publish_gold(lake, sv, run_id)
    return {"bronze": bv, "silver": sv, "gold_monthly": mv, "gold_cities": cv}


# ------------------------------------------------------------------ correction


def late_bronze_rows(late: DataFrame, load_time, label: str = LATE_BATCH_LABEL) -> DataFrame:
    """A typed late batch turned into bronze rows (numbers as text, no source file)."""
    df = normalize_names(late, lower=True)
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.lit(None).cast("string"))
    df = df.select(*RAW_COLUMNS)
    stamped = stamp_lineage(df, load_time, label)
    return stamped


def merge_late(
    lake: SalesLake,
    late: DataFrame,
    load_time=None,
    run_id: str | None = None,
    keys: tuple[str, ...] = ("order_id",),
) -> int:
    """Append late rows whose key is not in bronze yet; known orders stay untouched."""
    done = _step(lake.bronze, run_id, "merge")
    if done is not None:
        return done
    load_time = load_time or utc_now()
    target_version = lake.bronze.latest_version()
    target = lake.bronze.read(target_version)
    source = cast_to_target(late_bronze_rows(late, load_time), target.schema)
    inserted = rows_missing_from(source, target, keys)
    return lake.bronze.append(
        inserted,
        operation="MERGE",
        parameters=_params(run_id, "merge", read_version=target_version, only_label=LATE_BATCH_LABEL),
    )


def inserted_rows(lake: SalesLake, merge_version: int) -> DataFrame:
    """The rows a merge version added to bronze."""
    rows = lake.bronze.read_appended(merge_version - 1, merge_version)
    if rows is None:
        raise ValueError(f"bronze version {merge_version} is not an append")
    return rows


def propagate_late(
    lake: SalesLake,
    bronze_version: int | None = None,
    run_id: str | None = None,
    label: str = LATE_BATCH_LABEL,
) -> int:
    """Replace silver's rows of the late batch with the cleaned bronze rows of it.

    When silver holds none of the batch yet, the cleaned rows are appended as a
    new version. When it already holds exactly these rows (a repeated run), an
    empty version is recorded and nothing is rewritten. Only a changed batch
    rewrites silver without the earlier copy. All three give the same
    contents, so the step can be repeated.

    Bronze rows of other origin that silver has not processed yet are cleaned
    along with the batch, for the write records the bronze version as processed.
    """
    done = _step(lake.silver, run_id, "propagate")
    if done is not None:
        return done
    bv = lake.bronze.latest_version() if bronze_version is None else bronze_version
    sv = lake.silver.latest_version()
    silver = lake.silver.read(sv)
    processed = int(lake.silver.parameters(sv).get("bronze_version", "-1"))
    params = _params(run_id, "propagate", bronze_version=max(bv, processed), read_version=sv, label=label)
    added = lake.bronze.read_appended(min(processed, bv), bv)
    if added is None:
        # Bronze was rewritten since silver last read it.
        return lake.silver.overwrite(clean_sales(lake.bronze.read(bv)).select(*silver.columns), parameters=params)
    is_late = F.col("source_system").eqNullSafe(label)
    others = clean_sales(added.filter(~is_late)).select(*silver.columns)
    late_clean = clean_sales(rows_labelled(lake.bronze, label, bv)).select(*silver.columns)
    present = rows_labelled(lake.silver, label, sv)
    if present.isEmpty():
        if not others.isEmpty():
            # Stored by itself, so that the batch can be taken out again without a rewrite.
            lake.silver.append(others, parameters={"step": "catch up", "bronze_version": params["bronze_version"]})
        return lake.silver.append(late_clean, operation="APPEND", parameters={**params, "only_label": label})
    if present.exceptAll(late_clean).isEmpty() and late_clean.exceptAll(present).isEmpty():
        return lake.silver.append(others, operation="APPEND", parameters=params)
    kept = silver.filter(~is_late).unionByName(others)
    return lake.silver.overwrite(kept.unionByName(late_clean), operation="WRITE", parameters=params)


def refresh_gold(lake: SalesLake, run_id: str | None = None) -> tuple[int, int]:
    """Recompute both gold reports from the newest silver version, read once."""
    return publish_gold(lake, lake.silver.latest_version(), run_id, step="refresh")


def run_correction(
    lake: SalesLake, late: DataFrame, load_time=None, run_id: str | None = None
) -> dict[str, int]:
    """Merge late sales into bronze, propagate them to silver, refresh gold."""
    run_id = run_id or uuid.uuid4().hex
    bv = merge_late(lake, late, load_time, run_id)
    sv = propagate_late(lake, bv, run_id)
    mv, cv = refresh_gold(lake, run_id)
    return {"bronze": bv, "silver": sv, "gold_monthly": mv, "gold_cities": cv}


# ------------------------------------------------------------------------ undo


def _without_label(table: VersionedTable, label: str, parameters: dict[str, str]) -> int:
    """A new version of ``table`` without the rows of source ``label``.

    Writes that hold nothing else are dropped whole. Only if a write of mixed
    sources holds such rows too is the table rewritten.
    """
    known = {v: table.parameters(v).get("only_label") for v in table.writes()}
    mixed = table.read_writes([v for v, only in known.items() if only is None])
    if mixed.filter(F.col("source_system") == label).isEmpty():
        return table.drop_writes([v for v, only in known.items() if only == label], parameters=parameters)
    kept = table.read_writes([v for v, only in known.items() if only != label]).filter(~F.col("source_system").eqNullSafe(label))
    return table.overwrite(kept, operation="DELETE", parameters=parameters)


def undo_correction(lake: SalesLake, run_id: str | None = None, label: str = LATE_BATCH_LABEL) -> dict[str, int]:
    """Take the rows of source ``label`` out of bronze and silver and recompute both gold reports.

    Everything is written as new versions. All other rows stay, also those
    appended to bronze since: silver takes them in first where it has not yet.
    The new bronze version is recorded as processed, so a later refresh of
    silver doesn't bring the rows back. Started again with the same run id, an
    undo that stopped half way goes on where it stopped.
    """
    run_id = run_id or uuid.uuid4().hex
    bronze = _step(lake.bronze, run_id, "undo")
    if bronze is None:
        before = lake.bronze.latest_version()
        bronze = _without_label(lake.bronze, label, _params(run_id, "undo", read_version=before, label=label))
    silver = _step(lake.silver, run_id, "undo")
    if silver is None:
        before = int(lake.bronze.parameters(bronze)["read_version"])
        processed = int(lake.silver.parameters().get("bronze_version", "-1"))
        params = _params(run_id, "undo", bronze_version=bronze, label=label)
        missing = lake.bronze.read_appended(min(processed, before), before)
        if missing is None:
            cleaned = clean_sales(lake.bronze.read(bronze)).select(*lake.silver.schema().fieldNames())
            silver = lake.silver.overwrite(cleaned, parameters=params)
        else:
            missing = missing.filter(~F.col("source_system").eqNullSafe(label))
            if not missing.isEmpty():
                cleaned = clean_sales(missing).select(*lake.silver.schema().fieldNames())
                lake.silver.append(cleaned, parameters={"step": "catch up", "bronze_version": str(before)})
            silver = _without_label(lake.silver, label, params)
    monthly, cities = publish_gold(lake, silver, run_id, step="undo")
    return {"bronze": bronze, "silver": silver, "gold_monthly": monthly, "gold_cities": cities}


# --------------------------------------------------------- incremental refresh


def _taken_in(table: VersionedTable, silver: VersionedTable) -> list[int] | None:
    """The silver writes that the newest version of ``table`` was made from."""
    version = table.parameters().get("silver_version") if table.exists() else None
    return None if version is None else silver.writes(int(version))


def refresh_gold_incrementally(lake: SalesLake) -> tuple[int, int]:
    """Bring both gold reports up to date from what silver gained or lost since the last run.

    Sums per month and per city are kept as a table. Whole writes of silver that
    were added or taken away since are summed and added or subtracted, so an
    appended batch costs a scan of that batch alone. Each write records the
    silver version it takes in. A run that was stopped is completed by the next
    one, and a run that finds silver unchanged writes no report.
    """
    version = lake.silver.latest_version()
    now, before = lake.silver.writes(version), _taken_in(lake.gold_sums, lake.silver)
    params = {"step": "incremental", "silver_version": str(version)}
    if before != now:
        shared = set(now) & set(before or [])
        # After a rewrite nothing is shared, and the new rows alone give the sums.
        sums = report_sums(lake.silver.read_writes([v for v in now if v not in shared]))
        if shared:
            lost = report_sums(lake.silver.read_writes([v for v in before if v not in shared]))
            sums = added_sums([lake.gold_sums.read(), sums], [lost])
        lake.gold_sums.overwrite(sums.coalesce(1), parameters=params)
    sums = lake.gold_sums.read()
    for table, report in (
        (lake.gold_monthly, monthly_revenue_from_sums(sums, lake.report_year)),
        (lake.gold_cities, top_cities_from_sums(sums, lake.top_k)),
    ):
        if _taken_in(table, lake.silver) != now:
            table.overwrite(report.coalesce(1), parameters=params)
    replace_named_table(lake.gold_monthly.read(), lake.monthly_table_name, lake.named_location)
    replace_named_table(lake.gold_cities.read(), lake.cities_table_name, lake.named_location)
    return lake.gold_monthly.latest_version(), lake.gold_cities.latest_version()


def refresh_silver_incrementally(lake: SalesLake) -> int:
    """Clean only the bronze rows appended since the last processed bronze version.

    The processed bronze version is recorded with every silver write. When
    bronze was rewritten since then, silver is rebuilt from the new base.
    """
    latest_bronze = lake.bronze.latest_version()
    if latest_bronze is None:
        raise ValueError("bronze is empty")
    if not lake.silver.exists():
        return build_silver(lake, latest_bronze)
    processed = int(lake.silver.parameters().get("bronze_version", "-1"))
    if processed >= latest_bronze:
        return lake.silver.latest_version()
    added = lake.bronze.read_appended(processed, latest_bronze)
    params = {"step": "incremental", "bronze_version": str(latest_bronze)}
    if added is None:
        rebuilt = clean_sales(lake.bronze.read(latest_bronze))
        return lake.silver.overwrite(rebuilt, partition_by=["year"], parameters=params)
    silver_cols = lake.silver.schema().fieldNames()
    return lake.silver.append(clean_sales(added).select(*silver_cols), parameters=params)
