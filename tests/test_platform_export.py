"""The export without personal data: keys against Python's hmac, joins, and what must not be in it."""

from __future__ import annotations

import hmac
import os

import pytest

from tests.plans import plan_text
from tierline.plans.platform_export import PERSONAL, export_pseudonymized, pseudonymized
from tierline.plans.platform_jobs import PLATFORM_TABLES
from tierline.sources.tables import read_table

# Made up for the test; longer than one hash block.
SECRET = "not a real secret " * 5


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {name: read_table(spark, os.path.join(data_root, "odd"), name) for name in PLATFORM_TABLES}


@pytest.mark.parametrize("secret", [SECRET, "short"])
def test_keys_are_the_hmac_of_nicknames(spark, secret):
    names = spark.createDataFrame([("Ana",), ("ana",), ("ñandú 🎬",), ("",), (None,)], "nickname string")
    keys = [r.user_key for r in pseudonymized(spark, "users", names, secret).collect()]
    assert keys == [None if n is None else hmac.digest(secret.encode(), n.encode(), "sha256").hex() for n, in names.collect()]


def test_joins_keep_their_rows_and_personal_columns_are_gone(spark, tables, scratch_dir):
    exported = export_pseudonymized(spark, tables, SECRET, scratch_dir)
    assert set(exported) == set(tables) == set(os.listdir(scratch_dir))
    for name, table in exported.items():
        assert not {"nickname", "user_nickname", *PERSONAL} & set(table.columns)
        assert table.count() == tables[name].count()
    for child in ("profiles", "contracts", "movie_views", "ratings"):
        original = tables["users"].join(tables[child], tables["users"]["nickname"] == tables[child]["user_nickname"])
        assert exported["users"].join(exported[child], "user_key").count() == original.count()
    movies = exported["movies"].exceptAll(tables["movies"])
    assert movies.isEmpty()


def test_the_secret_is_needed_and_stays_out_of_plans(spark, tables, scratch_dir):
    with pytest.raises(ValueError, match="secret"):
        export_pseudonymized(spark, tables, "", scratch_dir)
    plan = plan_text(pseudonymized(spark, "users", tables["users"], "short"))
    pad = bytes(b ^ 0x36 for b in b"short")
    assert "short" not in plan and pad.hex().upper() not in plan.upper() and str(list(pad))[1:-1] not in plan
