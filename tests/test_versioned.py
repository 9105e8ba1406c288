"""Versioned Parquet tables: versions, time travel, history, names, failures."""

from __future__ import annotations

import glob
import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.plans import plan_text
from tierline.sources.versioned import VersionedTable, VersionNotFound, update_rows


@pytest.fixture()
def people(spark):
    # Made-up people and emails for the test.
    return spark.createDataFrame(
        [("ana", " Ana@X.org", None), ("bo", "bo@x.org", 2020), ("cy", None, 2021)],
        "name string, email string, year int",
    )


def test_overwrite_append_and_time_travel(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    assert t.overwrite(people) == 0
    extra = spark.createDataFrame([("di", "di@x.org", 2022)], people.schema)
    assert t.append(extra) == 1
    assert t.overwrite(people.filter("name = 'bo'")) == 2
    assert t.read(0).count() == 3
    assert t.read(1).count() == 4
    assert t.read(2).count() == 1
    assert t.read().count() == 1
    with pytest.raises(VersionNotFound):
        t.read(7)


def test_history_newest_first_with_row_counts(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people)
    t.update("year IS NULL", {"year": "1999"})
    t.append(people.limit(0))
    rows = t.history().collect()
    assert [r.version for r in rows] == [2, 1, 0]
    assert [r.operation for r in rows] == ["APPEND", "UPDATE", "WRITE"]
    assert [r.rows_written for r in rows] == [0, 3, 3]
    assert rows[0].committed_at >= rows[1].committed_at >= rows[2].committed_at
    assert t.read(2).count() == 3


def test_update_sees_old_row_and_null_predicate_changes_nothing(spark, people):
    out = update_rows(
        people,
        "email <> lower(trim(email))",
        {"email": "lower(trim(email))", "name": "upper(email)"},
    ).orderBy("name")
    rows = {r.year: (r.name, r.email) for r in out.collect()}
    # 'ana' matched: both expressions saw the old email.
    assert rows[None] == (" ANA@X.ORG", "ana@x.org")
    # NULL email makes the predicate NULL: the row stays as it was.
    assert rows[2021] == ("cy", None)
    assert rows[2020] == ("bo", "bo@x.org")


def test_old_versions_never_change(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people)
    before = sorted(map(tuple, t.read(0).collect()), key=repr)
    t.update("TRUE", {"email": "'gone'"})
    assert sorted(map(tuple, t.read(0).collect()), key=repr) == before


def test_schema_change_is_an_error(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people)
    with pytest.raises(ValueError):
        t.append(people.withColumn("year", F.col("year").cast("string")))


def test_unfinished_write_stays_invisible(spark, scratch_dir, people):
    path = os.path.join(scratch_dir, "people")
    t = VersionedTable(spark, path)
    t.overwrite(people)
    # Data written without a history row, as after a stop in the middle of a commit.
    people.write.parquet(os.path.join(path, "data", "v1-unfinished"))
    fresh = VersionedTable(spark, path)
    assert fresh.latest_version() == 0
    assert fresh.read().count() == 3
    assert fresh.append(people) == 1
    assert fresh.read().count() == 6


def test_partitioned_versions_prune_partitions(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people, partition_by=["year"])
    t.append(spark.createDataFrame([("di", "d@x", 2021)], people.schema))
    df = t.read()
    assert df.columns == ["name", "email", "year"]
    assert df.filter(F.col("year").isNull()).count() == 1
    scan = df.filter(F.col("year") == 2021)
    assert sorted(r.name for r in scan.collect()) == ["cy", "di"]
    assert "PartitionFilters: [isnotnull(year" in plan_text(scan)


def test_register_follows_later_versions_and_is_a_no_op_when_taken(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people)
    assert t.register("people_named_test") is True
    t.append(people)
    assert spark.sql("SELECT count(*) AS n FROM people_named_test").first().n == 6
    other = VersionedTable(spark, os.path.join(scratch_dir, "other"))
    other.overwrite(people.limit(1))
    assert other.register("people_named_test") is False
    assert spark.table("people_named_test").count() == 6


def test_compact_keeps_rows_and_old_versions(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people, partition_by=["year"])
    for _ in range(3):
        t.append(people)
    before = sorted(map(tuple, t.read().collect()), key=repr)
    v = t.compact()
    assert sorted(map(tuple, t.read().collect()), key=repr) == before
    assert t.history().filter(F.col("version") == v).first().base_version == v
    assert t.read(1).count() == 6


def test_history_reads_back_in_a_fresh_session_object(spark, scratch_dir, people):
    path = os.path.join(scratch_dir, "people")
    t = VersionedTable(spark, path)
    t.overwrite(people)
    t.append(people, parameters={"batch": "1"})
    t.update("name = 'bo'", {"year": "2030"})
    fresh = VersionedTable(spark, path)
    assert [e["version"] for e in fresh._entries()] == [0, 1, 2]
    assert fresh.parameters(1)["batch"] == "1"
    assert fresh.read().count() == 6
    assert fresh.read(0).count() == 3


def test_a_stop_while_history_is_written_leaves_the_last_version(spark, scratch_dir, people):
    path = os.path.join(scratch_dir, "people")
    VersionedTable(spark, path).overwrite(people)
    # Made up for the test: what a stopped write leaves, an unfinished hidden file.
    open(os.path.join(path, "history", ".0a1b-00000000000000000001.json"), "w").close()
    t = VersionedTable(spark, path)
    assert t.latest_version() == 0 and t.read().count() == 3
    assert t.append(people) == 1


def test_two_writers_cannot_commit_the_same_version(spark, scratch_dir, people):
    path = os.path.join(scratch_dir, "people")
    first, second = VersionedTable(spark, path), VersionedTable(spark, path)
    assert not first.exists() and not second.exists()
    first.overwrite(people)
    with pytest.raises(Exception):
        second.overwrite(people)
    assert VersionedTable(spark, path).latest_version() == 0


def test_a_taken_name_survives_later_writes(spark, scratch_dir, people):
    spark.range(1).createOrReplaceTempView("taken_name")
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people)
    assert not t.register("taken_name")
    t.append(people)
    assert spark.table("taken_name").columns == ["id"]


def test_many_partitioned_appends_are_one_scan_that_prunes(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people, partition_by=["year"])
    for _ in range(5):
        t.append(people)
    year = 2020
    found = t.read().filter(F.col("year") == year)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "PartitionFilters: [isnotnull(year" in plan
    assert found.count() == 6 * people.filter(F.col("year") == year).count()


def test_dropped_writes_leave_the_table_but_not_its_past(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    t.overwrite(people)
    t.append(people.limit(1))
    t.append(people.limit(2))
    assert t.drop_writes([1]) == 3
    fresh = VersionedTable(spark, t.path)
    assert (fresh.read().count(), fresh.row_count(), fresh.read(2).count()) == (5, 5, 6)
    assert fresh.read_appended(1) is None and fresh.read_appended(2) is None
    assert fresh.read_appended(0).count() == 2
    fresh.append(people.limit(1))
    assert fresh.read().count() == 6 and fresh.read_appended(3).count() == 1
    with pytest.raises(ValueError):
        fresh.drop_writes([1])
    fresh.compact()
    assert fresh.read().count() == 6


def test_removed_versions_free_their_space_and_kept_ones_stay_whole(spark, scratch_dir, people):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    for _ in range(2):
        t.overwrite(people)
        t.append(people.limit(1))
    assert t.remove_old_versions(keep=1) == []
    # Version 3 still holds what version 2 wrote.
    assert sorted(name.split("-")[0] for name in os.listdir(t.data_root)) == ["write=v2", "write=v3"]
    assert t.read().count() == 4 and t.readable_versions() == [3]
    for reader in (t, VersionedTable(spark, t.path)):
        with pytest.raises(VersionNotFound, match="removed"):
            reader.read(2)
        assert reader.history().count() == 4
        assert reader.read_appended(1) is None
    before = sorted(os.listdir(t.data_root))
    assert t.remove_old_versions(keep=1) == [] and sorted(os.listdir(t.data_root)) == before
    assert t.overwrite(people) == 4


def test_cleanup_can_be_repeated_after_a_stop(spark, scratch_dir, people, monkeypatch):
    t = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    for _ in range(3):
        t.overwrite(people)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr("tierline.sources.versioned.delete_folder", stop)
        t.remove_old_versions(keep=1)
    assert t.read().count() == 3
    t.remove_old_versions(keep=1)
    assert len(os.listdir(t.data_root)) == 1 and t.read().count() == 3


def test_cleanup_deletes_only_folders_of_its_own_run(spark, scratch_dir, people):
    path = os.path.join(scratch_dir, "people")
    VersionedTable(spark, path).overwrite(people)
    later = VersionedTable(spark, path)
    later.overwrite(people)
    left = later.remove_old_versions(keep=1)
    assert [os.path.basename(f).split("-")[0] for f in left] == ["write=v0"] and os.path.isdir(left[0])


def test_partitioned_rows_are_written_as_they_come(spark, scratch_dir):
    """A task that sorted its rows first would hold all of them before it opened a file."""

    def rows(batches):
        for _ in batches:
            many = pa.RecordBatch.from_pydict({"text": ["x" * 1000] * 5000, "opened": [False] * 5000, "year": [2018, 2019] * 2500})
            yield from (many, many)
            until = time.monotonic() + 15
            while not (found := glob.glob(f"{scratch_dir}/t/data/**/*.parquet", recursive=True)) and time.monotonic() < until:
                time.sleep(0.1)
            yield pa.RecordBatch.from_pydict({"text": ["last"], "opened": [bool(found)], "year": [2018]})

    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    table = VersionedTable(spark, f"{scratch_dir}/t")
    table.overwrite(spark.range(1, numPartitions=1).mapInArrow(rows, "text string, opened boolean, year long"), partition_by=["year"])
    assert table.read().filter("text = 'last'").first().opened
    assert {(r.year, r["count"]) for r in table.read().groupBy("year").count().collect()} == {(2018, 5001), (2019, 5000)}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
