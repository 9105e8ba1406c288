"""The movie platform's tables for analysts who must not learn who the users are.

Nicknames become keys that are equal wherever the nicknames are, so that every
join between the tables stays possible. A key is the nickname's HMAC-SHA256
under the caller's secret: without the secret, nobody can find a user's key by
trying nicknames.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources.versioned import VersionedTable

NICKNAMES = ("nickname", "user_nickname")
#: Columns that tell who a user is, or may do so.
PERSONAL = (
    "password", "email", "dni", "first_name", "last_name", "mobile_number",
    "birth_date", "address", "city", "postal_code", "comment",
)
#: Columns left out of each table.
LEFT_OUT = {"users": PERSONAL, "profiles": PERSONAL, "contracts": PERSONAL, "ratings": PERSONAL}
HASH_BLOCK = 64


def keyed_digest(spark: SparkSession, text: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``text`` in hexadecimal digits; NULL stays NULL.

    The secret's two pads come from subqueries, which keeps them out of query
    plans and event logs.
    """
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")
    inner, outer = (pads.select(F.first(side)).scalar() for side in ("inner", "outer"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymized(spark: SparkSession, name: str, table: DataFrame, secret: str) -> DataFrame:
    """``table`` with ``user_key`` in place of the nickname and without personal columns; all rows stay."""
    columns = [
        keyed_digest(spark, F.col(c), secret).alias("user_key") if c in NICKNAMES else F.col(c)
        for c in table.columns if c not in LEFT_OUT.get(name, ())
    ]
    return table.select(*columns)


def export_pseudonymized(spark: SparkSession, tables: dict[str, DataFrame], secret: str, root: str) -> dict[str, DataFrame]:
    """Write each table to ``root``/<name> as a new version without personal data; returns what was written."""
    if not secret:
        raise ValueError("a secret is needed to make the user keys")
    exported = {}
    for name, table in tables.items():
        target = VersionedTable(spark, f"{root.rstrip('/')}/{name}")
        exported[name] = target.read(target.overwrite(pseudonymized(spark, name, table, secret), operation="EXPORT"))
    return exported
