"""Versioned tables as plain Parquet snapshots.

A table lives in one folder::

    <table>/data/write=v<N>-<token>/   rows written by version N (with any partition
                                 sub-folders below it); never changed again
    <table>/history/<N>.json     one small JSON entry per committed version
    <table>/cleanups/<N>.json    versions before N were removed

The history entry of a version is created only after its data folder was
committed, so a write that stops half way is never visible: readers only read
folders named by history entries, and a restarted write picks a fresh folder.
An entry is created with "fail if it exists", so two writers that race for the
same version cannot both commit it.

An overwrite or update stores all rows and is its own base; an append (a
merge that inserts rows) stores only the new rows and inherits the base of the
version before it. Version N is the union of the folders from its base to N,
without those that a later version dropped. Dropping takes back what whole
writes added, and neither reads nor writes any row.

Limits: one writer per table at a time, no transaction across tables, and an
update rewrites the whole snapshot.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.sources.filesystem import create_text, delete_folder, folder_exists, list_files

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("base_version", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("rows_written", T.LongType(), False),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("partition_by", T.ArrayType(T.StringType()), False),
        T.StructField("data_path", T.StringType(), False),
    ]
)


_HISTORY_JSON_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("base_version", T.LongType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("rows_written", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("partition_by", T.ArrayType(T.StringType())),
        T.StructField("data_path", T.StringType()),
        T.StructField("dropped", T.ArrayType(T.LongType())),
    ]
)


#: Partitions that a writing task keeps open at a time; only rows of further ones are sorted.
OPEN_PARTITIONS = 16


@contextmanager
def partitions_kept_open(spark: SparkSession) -> Iterator[None]:
    """Within it, partitioned rows are written as they come.

    Otherwise each task first sorts its rows by partition and holds them all.
    A limit that the session sets itself stays.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, before if int(before) > 0 else str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _entry_from_row(row) -> dict:
    e = row.asDict()
    e["committed_at"] = _dt.datetime.fromisoformat(e["committed_at"])
    e["parameters"] = dict(e["parameters"] or {})
    e["partition_by"] = list(e["partition_by"] or [])
    e["dropped"] = list(e["dropped"] or [])
    return e


def _entry_to_json(entry: dict) -> str:
    e = dict(entry)
    e["committed_at"] = e["committed_at"].astimezone(_dt.timezone.utc).isoformat()
    return json.dumps(e, sort_keys=True)


class VersionNotFound(ValueError):
    """Raised when a version that was never committed is requested."""


class VersionedTable:
    """A table whose every write is a new, readable version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_root = f"{self.path}/data"
        self.history_path = f"{self.path}/history"
        self.cleanups_path = f"{self.path}/cleanups"
        self._own_folders: set[str] = set()
        self._kept_from: int | None = None
        self._names: list[str] = []
        self._cache: list[dict] | None = None

    # ------------------------------------------------------------------ history
    def _entries(self) -> list[dict]:
        """Committed versions, oldest first (metadata only, one entry per version)."""
        if self._cache is not None:
            return list(self._cache)
        entries = []
        if list_files(self.spark, self.history_path, ".json"):
            rows = self.spark.read.schema(_HISTORY_JSON_SCHEMA).json(self.history_path).collect()
            entries = [_entry_from_row(r) for r in rows]
        self._cache = sorted(entries, key=lambda e: e["version"])
        return list(self._cache)

    def refresh(self) -> None:
        """Forget cached history, e.g. after another process wrote the table."""
        self._cache = None
        self._kept_from = None

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        rows = [tuple(e[f] for f in HISTORY_SCHEMA.fieldNames()) for e in self._entries()]
        return self.spark.createDataFrame(rows, HISTORY_SCHEMA).orderBy(F.desc("version"))

    def latest_version(self) -> int | None:
        entries = self._entries()
        return entries[-1]["version"] if entries else None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def find_version(self, **parameters: str) -> int | None:
        """Newest version whose recorded parameters contain all given pairs."""
        found = None
        for e in self._entries():
            params = e["parameters"] or {}
            if all(params.get(k) == str(v) for k, v in parameters.items()):
                found = e["version"]
        return found

    def schema(self, version: int | None = None) -> T.StructType:
        entry = self._entry(version)
        return T.StructType.fromJson(json.loads(entry["schema_json"]))

    def _entry(self, version: int | None) -> dict:
        entries = self._entries()
        if not entries:
            raise VersionNotFound(f"table {self.path} has no versions")
        if version is None:
            return entries[-1]
        for e in entries:
            if e["version"] == version:
                return e
        raise VersionNotFound(f"table {self.path} has no version {version}")

    # --------------------------------------------------------------------- read
    def read(self, version: int | None = None) -> DataFrame:
        """The table as it was at ``version`` (default: the newest)."""
        return self.read_writes(self.writes(version), version)

    def writes(self, version: int | None = None) -> list[int]:
        """The versions whose writes make up the table at ``version``, oldest first."""
        target = self._entry(version)
        if target["version"] < self._first_kept():
            raise VersionNotFound(f"version {version} of table {self.path} was removed")
        return [
            e["version"]
            for e in self._entries()
            if target["base_version"] <= e["version"] <= target["version"]
            and e["rows_written"] > 0
            and e["version"] not in target["dropped"]
        ]

    def read_writes(self, writes: Sequence[int], version: int | None = None) -> DataFrame:
        """Only the rows that the versions ``writes`` stored, with the columns of ``version``."""
        target = self._entry(version)
        schema = T.StructType.fromJson(json.loads(target["schema_json"]))
        paths = [e["data_path"] for e in self._entries() if e["version"] in writes]
        return self._read_paths(paths, schema, bool(target["partition_by"]))

    def row_count(self, version: int | None = None) -> int:
        """Rows of the table at ``version``, from the history alone."""
        return sum(self.rows_written(v) for v in self.writes(version))

    def _read_paths(self, paths: list[str], schema: T.StructType, partitioned: bool) -> DataFrame:
        """Rows of the given version folders.

        All folders are read in one scan. Below the common root a folder's own
        name counts as one more partition column, which is left out; filters on
        the table's partition columns prune the scan.
        """
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if partitioned:
            reader = reader.option("basePath", self.data_root)
        return reader.parquet(*paths).select(*schema.fieldNames())

    def read_appended(self, after: int, upto: int | None = None) -> DataFrame | None:
        """Rows added by the versions after ``after`` up to ``upto``.

        Returns None when one of those versions rewrote the table (its base
        lies after ``after``) or dropped rows that ``after`` held, or when
        ``after`` was removed; the caller must then start again from the whole
        table.
        """
        target = self._entry(upto)
        if after < self._first_kept() or target["base_version"] > after or set(self.writes(after)) - set(self.writes(upto)):
            return None
        return self.read_writes([v for v in self.writes(upto) if v > after], upto)

    def rows_written(self, version: int | None = None) -> int:
        """Rows stored by one version (all rows for an overwrite, new rows for an append)."""
        return int(self._entry(version)["rows_written"])

    def parameters(self, version: int | None = None) -> dict[str, str]:
        return dict(self._entry(version)["parameters"] or {})

    # -------------------------------------------------------------------- write
    def _commit(
        self,
        df: DataFrame,
        operation: str,
        append: bool,
        partition_by: Sequence[str] | None,
        parameters: Mapping[str, object] | None,
    ) -> int:
        entries = self._entries()
        prev = entries[-1] if entries else None
        if prev is not None:
            stored = T.StructType.fromJson(json.loads(prev["schema_json"]))
            if [(f.name, f.dataType) for f in stored] != [(f.name, f.dataType) for f in df.schema]:
                raise ValueError(
                    f"schema of the write {df.schema.simpleString()} differs from the "
                    f"stored schema {stored.simpleString()} of {self.path}"
                )
            if partition_by is None:
                partition_by = list(prev["partition_by"])
            elif list(partition_by) != list(prev["partition_by"]):
                raise ValueError(f"{self.path} is partitioned by {prev['partition_by']}")
        partition_by = list(partition_by or [])
        version = prev["version"] + 1 if prev else 0
        base = prev["base_version"] if (append and prev) else version
        data_path = f"{self.data_root}/write=v{version}-{uuid.uuid4().hex[:12]}"
        self._own_folders.add(data_path)

        obs = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with partitions_kept_open(self.spark):
            writer.parquet(data_path)
        rows = int(obs.get.get("rows", 0) or 0)

        now = _dt.datetime.now(_dt.timezone.utc)
        if prev is not None:
            now = max(now, prev["committed_at"])
        entry = {
            "version": version,
            "base_version": base,
            "committed_at": now,
            "operation": operation,
            "parameters": {str(k): str(v) for k, v in (parameters or {}).items()},
            "rows_written": rows,
            "schema_json": df.schema.json(),
            "partition_by": partition_by,
            "data_path": data_path,
            "dropped": prev["dropped"] if append and prev else [],
        }
        return self._record(entry)

    def _record(self, entry: dict) -> int:
        """Make a version visible by writing its history entry."""
        version = entry["version"]
        create_text(self.spark, f"{self.history_path}/{version:020d}.json", _entry_to_json(entry))
        self._cache = [*self._entries(), entry]
        for name in self._names:
            self.read(version).createOrReplaceTempView(name)
        return version

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        operation: str = "WRITE",
        parameters: Mapping[str, object] | None = None,
    ) -> int:
        """Store ``df`` as the whole table in a new version; returns the version."""
        return self._commit(df, operation, False, partition_by, parameters)

    def append(
        self,
        df: DataFrame,
        operation: str = "APPEND",
        parameters: Mapping[str, object] | None = None,
    ) -> int:
        """Add ``df``'s rows to the table as a new version; returns the version."""
        if not self.exists():
            return self._commit(df, operation, False, None, parameters)
        return self._commit(df, operation, True, None, parameters)

    def drop_writes(
        self, writes: Sequence[int], operation: str = "DELETE", parameters: Mapping[str, object] | None = None
    ) -> int:
        """Take the rows that the versions ``writes`` stored out of the table, as a new version.

        Versions from before stay as they were.
        """
        prev = self._entry(None)
        unknown = set(writes) - set(self.writes())
        if unknown:
            raise ValueError(f"{self.path} holds no rows written by versions {sorted(unknown)}")
        return self._record(
            {
                **prev,
                "version": prev["version"] + 1,
                "committed_at": max(_dt.datetime.now(_dt.timezone.utc), prev["committed_at"]),
                "operation": operation,
                "parameters": {str(k): str(v) for k, v in (parameters or {}).items()},
                "rows_written": 0,
                "dropped": sorted({*prev["dropped"], *writes}),
            }
        )

    def update(
        self,
        condition: str | Column,
        assignments: Mapping[str, str | Column],
        parameters: Mapping[str, object] | None = None,
    ) -> int:
        """Set columns on rows where ``condition`` holds, as a new version.

        ``condition`` and the assigned values are SQL expressions or Columns.
        Every expression sees the old row; a NULL condition changes nothing.
        """
        current = self.read()
        new_rows = update_rows(current, condition, assignments)
        params = {"predicate": str(condition)}
        params.update({f"set.{k}": str(v) for k, v in assignments.items()})
        params.update(parameters or {})
        return self._commit(new_rows, "UPDATE", False, None, params)

    def compact(self, parameters: Mapping[str, object] | None = None) -> int:
        """Rewrite the current rows as one new base version.

        Many small appends (for example one per streaming batch) make reads
        union many folders; after compaction a read touches one folder set.
        Earlier versions stay readable.
        """
        return self._commit(self.read(), "COMPACT", False, None, parameters)

    # ------------------------------------------------------------------ cleanup
    def _first_kept(self) -> int:
        if self._kept_from is None:
            cleanups = list_files(self.spark, self.cleanups_path, ".json")
            self._kept_from = max((int(path.rsplit("/", 1)[-1].removesuffix(".json")) for path in cleanups), default=0)
        return self._kept_from

    def readable_versions(self) -> list[int]:
        """All versions that can still be read, oldest first."""
        return [e["version"] for e in self._entries() if e["version"] >= self._first_kept()]

    def remove_old_versions(self, keep: int = 1) -> list[str]:
        """Remove all but the ``keep`` newest versions and the stored rows that only they held.

        Removed versions stay in the history, and reading one is an error. The
        removal is recorded before anything is deleted, so a run that stops half
        way leaves no version that reads incompletely, and can be repeated.

        Only folders that this object wrote are deleted, those of stopped writes
        included. Returns the other folders that no kept version needs, for
        whoever owns them to delete.
        """
        if keep < 1:
            raise ValueError("at least the newest version must be kept")
        versions = self.readable_versions()
        first = versions[-keep:][0] if versions else 0
        if first > self._first_kept():
            create_text(self.spark, f"{self.cleanups_path}/{first:020d}.json", json.dumps({"kept_from": first}))
            self._kept_from = first
        needed = {v for kept in self.readable_versions() for v in self.writes(kept)}
        folders = {e["version"]: e["data_path"] for e in self._entries()}
        in_use = {folders[v] for v in needed}
        for folder in sorted(self._own_folders - in_use):
            delete_folder(self.spark, folder)
            self._own_folders.discard(folder)
        return [f for f in sorted(set(folders.values()) - in_use) if folder_exists(self.spark, f)]

    # -------------------------------------------------------------------- names
    def register(self, name: str) -> bool:
        """Give the table a SQL name without copying it; a no-op if the name exists.

        The name follows later versions written through this object.
        Returns True when the name was created.
        """
        if self.spark.catalog.tableExists(name):
            return False
        self._names.append(name)
        self.read().createOrReplaceTempView(name)
        return True


def update_rows(
    df: DataFrame, condition: str | Column, assignments: Mapping[str, str | Column]
) -> DataFrame:
    """Rows of ``df`` with ``assignments`` applied where ``condition`` is true."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns in update: {sorted(unknown)}")
    cols = []
    for field in df.schema:
        if field.name in assignments:
            value = assignments[field.name]
            value = F.expr(value) if isinstance(value, str) else value
            cols.append(
                F.when(cond, value.cast(field.dataType))
                .otherwise(F.col(field.name))
                .alias(field.name)
            )
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def replace_named_table(df: DataFrame, name: str, location: str) -> None:
    """Create or replace the catalog table ``name`` with ``df``'s rows.

    The rows are copied to a fresh folder below ``location``; the name is then
    pointed at it, so a reader of the old copy is never disturbed.
    """
    path = f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
