"""Key, reference and type rules of the movie platform's schema as Spark jobs.

Spark tables carry no enforced keys, so each declared rule becomes a set-based
check that returns the violating rows. Child tables are aggregated by their
reference key before any join, so a very active user costs one row, not all
of that user's views.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared primary keys of the platform tables, in declared column order.
PRIMARY_KEYS: dict[str, list[str]] = {
    "users": ["nickname"],
    "profiles": ["user_nickname"],
    "contract_types": ["code"],
    "contracts": ["user_nickname", "contract_type", "start_date"],
    "movies": ["title", "director"],
    "movie_views": ["user_nickname", "movie_title", "movie_director", "view_date"],
    "ratings": ["imdb_id", "user_nickname"],
}


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: child columns -> parent columns."""

    name: str
    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


# Declared references between the platform tables.
REFERENCES: list[Reference] = [
    Reference("profiles_users", "profiles", ("user_nickname",), "users", ("nickname",)),
    Reference("contracts_users", "contracts", ("user_nickname",), "users", ("nickname",)),
    Reference("contracts_types", "contracts", ("contract_type",), "contract_types", ("code",)),
    Reference("views_users", "movie_views", ("user_nickname",), "users", ("nickname",)),
    Reference(
        "views_movies", "movie_views", ("movie_title", "movie_director"), "movies", ("title", "director")
    ),
    Reference("ratings_users", "ratings", ("user_nickname",), "users", ("nickname",)),
    Reference(
        "ratings_movies", "ratings", ("movie_title", "movie_director"), "movies", ("title", "director")
    ),
]

# Required (NOT NULL) columns beyond the keys.
NOT_NULL_RULES: list[tuple[str, str, str]] = [
    ("users", "password", "nickname"),
    ("users", "email", "nickname"),
    ("users", "registration_date", "nickname"),
    ("profiles", "dni", "user_nickname"),
]

# Declared UNIQUE columns.
UNIQUE_RULES: list[tuple[str, str]] = [("users", "email"), ("profiles", "dni")]


def _key_text(columns: Sequence[str]) -> Column:
    """Key values as an array of text; dates as yyyy-MM-dd, NULL parts stay NULL."""
    return F.array(*[F.col(c).cast("string") for c in columns])


def primary_key_violations(tables: Mapping[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    """Keys held by more than one row or with a NULL part, per table."""
    parts = []
    for name, cols in keys.items():
        counted = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        any_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
        parts.append(
            counted.filter((F.col("rows") > 1) | any_null).select(
                F.lit(name).alias("table_name"), _key_text(cols).alias("key"), "rows"
            )
        )
    return _union(parts)


def foreign_key_orphans(tables: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Child key values (no NULL part) that no parent row holds."""
    parts = []
    for ref in references:
        child_cols = list(ref.child_columns)
        child = (
            tables[ref.child]
            .dropna(subset=child_cols)
            .groupBy(*child_cols)
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parent = tables[ref.parent].select(
            *[F.col(p).alias(c) for p, c in zip(ref.parent_columns, child_cols)]
        )
        orphans = child.join(parent, child_cols, "left_anti")
        parts.append(
            orphans.select(F.lit(ref.name).alias("reference"), _key_text(child_cols).alias("key"), "rows")
        )
    return _union(parts)


def not_null_violations(tables: Mapping[str, DataFrame], rules=NOT_NULL_RULES) -> DataFrame:
    parts = [
        tables[t]
        .filter(F.col(c).isNull())
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(k).alias("row_key"))
        for t, c, k in rules
    ]
    return _union(parts)


def unique_violations(tables: Mapping[str, DataFrame], rules=UNIQUE_RULES) -> DataFrame:
    parts = [
        tables[t]
        .filter(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows")
        for t, c in rules
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- typed loading


@dataclass(frozen=True)
class ColumnRule:
    """Target of one column: NOT NULL, maximum characters, digits before the decimal point, type."""

    name: str
    not_null: bool = False
    max_length: int | None = None
    integer_digits: int | None = None
    type_name: str | None = None


# Target types of the users and ratings tables.
USERS_TARGET = [
    ColumnRule("nickname", not_null=True, max_length=50),
    ColumnRule("password", not_null=True, max_length=255),
    ColumnRule("email", not_null=True, max_length=100),
    ColumnRule("registration_date", not_null=True),
]
RATINGS_TARGET = [
    ColumnRule("imdb_id", not_null=True, max_length=20),
    ColumnRule("user_nickname", not_null=True, max_length=50),
    ColumnRule("movie_title", max_length=100),
    ColumnRule("movie_director", max_length=100),
    ColumnRule("rating", integer_digits=1, type_name="decimal(2,1)"),
    ColumnRule("comment"),
    ColumnRule("rating_date"),
]
# Limits of the other platform tables; columns without a rule always fit.
PLATFORM_TARGETS: dict[str, list[ColumnRule]] = {
    "profiles": [
        ColumnRule("user_nickname", not_null=True, max_length=50),
        ColumnRule("dni", not_null=True, max_length=20),
        ColumnRule("first_name", max_length=50),
        ColumnRule("last_name", max_length=50),
        ColumnRule("mobile_number", max_length=20),
    ],
    "contract_types": [ColumnRule("code", not_null=True, max_length=20), ColumnRule("description", max_length=100)],
    "contracts": [
        ColumnRule("user_nickname", not_null=True, max_length=50),
        ColumnRule("dni", max_length=20),
        ColumnRule("contract_type", not_null=True, max_length=20),
        ColumnRule("address", max_length=100),
        ColumnRule("city", max_length=50),
        ColumnRule("postal_code", max_length=20),
        ColumnRule("country", max_length=50),
        ColumnRule("start_date", not_null=True),
    ],
    "movies": [
        ColumnRule("title", not_null=True, max_length=100),
        ColumnRule("director", not_null=True, max_length=100),
        ColumnRule("aspect_ratio", max_length=10),
        ColumnRule("age_rating", max_length=10),
        ColumnRule("country", max_length=50),
        ColumnRule("language", max_length=20),
        ColumnRule("imdb_link", max_length=255),
    ],
    "movie_views": [
        ColumnRule("user_nickname", not_null=True, max_length=50),
        ColumnRule("movie_title", not_null=True, max_length=100),
        ColumnRule("movie_director", not_null=True, max_length=100),
        ColumnRule("view_date", not_null=True),
    ],
}


def type_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> Column:
    """Array of failed rules, in column order: 'col:null', 'col:length', 'col:precision'."""
    checks = []
    for r in rules:
        c = F.col(r.name)
        if r.not_null:
            checks.append(F.when(c.isNull(), F.lit(f"{r.name}:null")))
        if r.max_length is not None:
            checks.append(F.when(F.length(c) > r.max_length, F.lit(f"{r.name}:length")))
        if r.integer_digits is not None:
            checks.append(
                F.when(F.abs(c) >= 10 ** r.integer_digits, F.lit(f"{r.name}:precision"))
            )
    return F.array_compact(F.array(*checks))


def split_by_type(df: DataFrame, rules: Sequence[ColumnRule]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in their target types, rejected rows as given with ``reasons``)."""
    tagged = df.withColumn("reasons", type_violations(df, rules))
    typed = {r.name: F.col(r.name).cast(r.type_name) for r in rules if r.type_name}
    accepted = tagged.filter(F.size("reasons") == 0).drop("reasons").withColumns(typed)
    rejected = tagged.filter(F.size("reasons") > 0)
    return accepted, rejected


def rejected_keys(rejected: Mapping[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    """Table, primary key and reasons of every rejected row."""
    return _union(
        [df.select(F.lit(t).alias("table_name"), _key_text(keys[t]).alias("key"), "reasons") for t, df in rejected.items()]
    )


# ------------------------------------------------------------ parent changes


def referencing_rows(
    changed: DataFrame, children: Mapping[str, DataFrame], column: str = "user_nickname"
) -> DataFrame:
    """Rows of child tables that reference a changed key and so block the change.

    ``changed`` has one column ``nickname``. Children are counted per key first.
    """
    parts = []
    for name, child in children.items():
        counted = child.groupBy(F.col(column).alias("user_nickname")).agg(F.count(F.lit(1)).alias("rows"))
        hit = counted.join(
            changed.select(F.col("nickname").alias("user_nickname")).distinct(), "user_nickname", "left_semi"
        )
        parts.append(hit.select(F.lit(name).alias("table_name"), "user_nickname", "rows"))
    return _union(parts)


def reference_counts(
    parents: DataFrame, keys: Sequence[str], children: Mapping[str, tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """``parents`` with a count per child table: its rows that reference the parent's key.

    ``children`` maps the new column to a child table and its referencing
    columns, in the order of ``keys``. A reference with a NULL part points nowhere.
    """
    for name, (child, columns) in children.items():
        held = child.select(*[F.col(c).alias(k) for c, k in zip(columns, keys)]).dropna()
        counted = held.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        parents = parents.join(counted, list(keys), "left").fillna(0, [name])
    return parents


def code_changes(
    parent: DataFrame, column: str, deleted: Sequence[str], renames: Mapping[str, str]
) -> tuple[list[str], dict[str, str], dict[str, str]]:
    """(codes to delete, renames to apply, renames refused) for the codes that ``parent`` holds.

    A rename is refused if its new code is taken, by a row of ``parent`` or by
    another rename. A code that is deleted is not renamed.
    """
    asked = [*deleted, *renames, *renames.values()]
    held = {r[0] for r in parent.filter(F.col(column).isin(asked)).select(column).distinct().collect()}
    wanted = {old: new for old, new in renames.items() if old in held and old not in deleted}
    new_codes = list(renames.values())
    refused = {old: new for old, new in wanted.items() if new in held or new_codes.count(new) > 1}
    return [c for c in deleted if c in held], {o: n for o, n in wanted.items() if o not in refused}, refused


def change_codes(df: DataFrame, column: str, deleted: Sequence[str], renames: Mapping[str, str]) -> DataFrame:
    """``df`` without rows that hold a deleted code, and with renamed codes rewritten."""
    code = F.col(column)
    kept = df.filter(code.isNull() | ~code.isin(list(deleted)))
    return kept.replace(dict(renames), subset=[column]) if renames else kept


def unreferenced(changed: DataFrame, blockers: DataFrame) -> DataFrame:
    """Keys of ``changed`` that no blocking row references."""
    blocked = blockers.select(F.col("user_nickname").alias("nickname"))
    return changed.select("nickname").distinct().join(blocked, "nickname", "left_anti")


def delete_cascade(
    deleted: DataFrame, parent: DataFrame, children: Mapping[str, DataFrame],
    parent_key: str = "nickname", child_key: str = "user_nickname",
) -> dict[str, DataFrame]:
    """Parent and child tables with the deleted keys (and their children) removed."""
    keys = deleted.select(F.col("nickname").alias(parent_key)).distinct()
    out = {"__parent__": parent.join(keys, parent_key, "left_anti").select(*parent.columns)}
    ck = keys.select(F.col(parent_key).alias(child_key))
    for name, child in children.items():
        out[name] = child.join(ck, child_key, "left_anti").select(*child.columns)
    return out


def rename_keys(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Rewrite ``column`` through ``mapping(old, new)``; unmapped values stay."""
    m = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    joined = df.join(m, df[column] == m["_old"], "left")
    return joined.select(
        *[
            (F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(c))).alias(c)
            if c == column
            else F.col(c)
            for c in df.columns
        ]
    )


# ------------------------------------------------------- collation conflicts


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


@F.pandas_udf(T.StringType())
def fold_case_accents(s: pd.Series) -> pd.Series:
    """Lower case and strip accents (canonical decomposition, marks dropped)."""
    return s.map(_fold)


def case_insensitive_conflicts(users: DataFrame) -> DataFrame:
    """Nicknames and emails that differ exactly but collide without case and accents.

    An email's normal form is taken after trimming spaces; whether two values
    differ is judged on the values as stored.
    """
    values = F.array(
        F.struct(
            F.lit("nickname").alias("kind"),
            F.col("nickname").alias("orig"),
            F.col("nickname").alias("value"),
        ),
        F.struct(
            F.lit("email").alias("kind"),
            F.col("email").alias("orig"),
            F.trim(F.col("email")).alias("value"),
        ),
    )
    forms = (
        users.select("nickname", F.explode(values).alias("v"))
        .select("nickname", "v.kind", "v.orig", "v.value")
        .filter(F.col("value").isNotNull())
        .withColumn("value_norm", fold_case_accents(F.col("value")))
    )
    return (
        forms.groupBy("kind", "value_norm")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("orig").alias("variants"),
            F.sort_array(F.collect_set("nickname")).alias("members"),
        )
        .filter((F.col("n") >= 2) & (F.col("variants") > 1))
        .select("kind", "value_norm", "members", "n")
    )


#: Texts are equal under it if they differ at most in case and accents; blanks and punctuation count.
ALIKE = "UNICODE_CI_AI"


def _alike(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The key columns for comparisons that ignore case and accents, as p0, p1, ..."""
    return [
        (F.collate(F.col(c), ALIKE) if df.schema[c].dataType == T.StringType() else F.col(c)).alias(f"p{k}")
        for k, c in enumerate(columns)
    ]


def collation_conflicts(tables: Mapping[str, DataFrame], keys=PRIMARY_KEYS, unique=UNIQUE_RULES, references=REFERENCES) -> DataFrame:
    """Exact keys that break a rule only once case and accents are ignored: (rule, key, rows).

    For primary keys (rule: the table) and unique columns (table.column), values
    that are alike but not equal to another value of the table; for references,
    child keys without an equal parent but with one that is alike. Keys with a
    NULL part are ignored. Equal values are counted first, so only distinct ones
    are compared.
    """
    parts = []
    for rule, table, columns in [*((t, t, c) for t, c in keys.items()), *((f"{t}.{c}", t, [c]) for t, c in unique)]:
        exact = tables[table].dropna(subset=columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
        named = exact.select(_key_text(columns).alias("key"), "rows", *_alike(exact, columns))
        places = [f"p{k}" for k in range(len(columns))]
        # Such texts are grouped by sorting, which is slow: dealt out by value first, they are sorted once.
        several = named.repartition(*places).groupBy(*places).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        parts.append(named.join(several, places, "left_semi").select(F.lit(rule).alias("rule"), "key", "rows"))
    for r in references:
        columns = list(r.child_columns)
        child = tables[r.child].dropna(subset=columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
        parent = tables[r.parent].select(*[F.col(p).alias(c) for p, c in zip(r.parent_columns, columns)]).dropna().distinct()
        lone = child.join(parent, columns, "left_anti")
        named = lone.select(_key_text(columns).alias("key"), "rows", *_alike(lone, columns))
        found = named.join(parent.select(*_alike(parent, columns)), [f"p{k}" for k in range(len(columns))], "left_semi")
        parts.append(found.select(F.lit(r.name).alias("rule"), "key", "rows"))
    return _union(parts)


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL over the given tables; the tests compare the checks with them.


def _pk_sql(table: str, cols: list[str]) -> str:
    key = ", ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    group = ", ".join(cols)
    return (
        f"SELECT '{table}' AS table_name, [{key}] AS key, count(*) AS rows FROM {table} "
        f"GROUP BY {group} HAVING count(*) > 1 OR {nulls}"
    )


def _fk_sql(ref: Reference) -> str:
    key = ", ".join(f"CAST(c.{c} AS VARCHAR)" for c in ref.child_columns)
    not_null = " AND ".join(f"c.{c} IS NOT NULL" for c in ref.child_columns)
    match = " AND ".join(f"p.{p} = c.{c}" for p, c in zip(ref.parent_columns, ref.child_columns))
    group = ", ".join(f"c.{c}" for c in ref.child_columns)
    return (
        f"SELECT '{ref.name}' AS reference, [{key}] AS key, count(*) AS rows FROM {ref.child} c "
        f"WHERE {not_null} AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE {match}) GROUP BY {group}"
    )


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_pk_sql(t, c) for t, c in PRIMARY_KEYS.items())

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(_fk_sql(r) for r in REFERENCES)

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_key FROM {t} WHERE {c} IS NULL"
    for t, c, k in NOT_NULL_RULES
)

UNIQUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_RULES
)


def _reasons_sql(rules: list[ColumnRule]) -> str:
    checks = []
    for r in rules:
        if r.not_null:
            checks.append(f"CASE WHEN {r.name} IS NULL THEN '{r.name}:null' END")
        if r.max_length is not None:
            checks.append(f"CASE WHEN length({r.name}) > {r.max_length} THEN '{r.name}:length' END")
        if r.integer_digits is not None:
            checks.append(
                f"CASE WHEN abs({r.name}) >= {10 ** r.integer_digits} THEN '{r.name}:precision' END"
            )
    return "list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)"


USERS_TYPED_LOAD_REJECTS_SQL = f"""
SELECT nickname, reasons FROM (
  SELECT nickname, {_reasons_sql(USERS_TARGET)} AS reasons FROM users)
WHERE len(reasons) > 0"""

RATINGS_TYPED_LOAD_REJECTS_SQL = f"""
SELECT imdb_id, user_nickname, rating, reasons FROM (
  SELECT imdb_id, user_nickname, rating, {_reasons_sql(RATINGS_TARGET)} AS reasons FROM ratings)
WHERE len(reasons) > 0"""

RESTRICT_BLOCKED_DELETES_SQL = """
WITH d AS (SELECT DISTINCT nickname FROM users WHERE registration_date IS NULL)
SELECT 'movie_views' AS table_name, user_nickname, count(*) AS rows FROM movie_views
WHERE user_nickname IN (SELECT nickname FROM d) GROUP BY user_nickname
UNION ALL
SELECT 'ratings' AS table_name, user_nickname, count(*) AS rows FROM ratings
WHERE user_nickname IN (SELECT nickname FROM d) GROUP BY user_nickname"""

PLATFORM_TYPED_LOAD_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, [{', '.join(f'CAST({c} AS VARCHAR)' for c in PRIMARY_KEYS[t])}] AS key, "
    f"{_reasons_sql(rules)} AS reasons FROM {t} WHERE len({_reasons_sql(rules)}) > 0"
    for t, rules in PLATFORM_TARGETS.items()
)

RESTRICT_DELETE_MOVIES_SQL = """
SELECT *, view_rows = 0 AND rating_rows = 0 AS deleted FROM (
  SELECT title, director,
    (SELECT count(*) FROM movie_views v WHERE v.movie_title = m.title AND v.movie_director = m.director) AS view_rows,
    (SELECT count(*) FROM ratings r WHERE r.movie_title = m.title AND r.movie_director = m.director) AS rating_rows
  FROM movies m WHERE release_year < 1960)"""

CASCADE_CHANGE_PLANS_SQL = """
SELECT user_nickname, dni,
  CASE WHEN contract_type = 'PLAN-B' AND EXISTS (SELECT 1 FROM contract_types WHERE code = 'PLAN-B')
        AND NOT EXISTS (SELECT 1 FROM contract_types WHERE code = 'PLAN-BASIC')
       THEN 'PLAN-BASIC' ELSE contract_type END AS contract_type,
  address, city, postal_code, country, start_date, end_date
FROM contracts
WHERE contract_type <> 'PLAN-S' OR NOT EXISTS (SELECT 1 FROM contract_types WHERE code = 'PLAN-S')"""

CONTRACT_VERSION_CHANGES_SQL = f"""
WITH after AS ({CASCADE_CHANGE_PLANS_SQL}),
held AS (SELECT *, 1 AS b, 0 AS a FROM contracts UNION ALL SELECT *, 0, 1 FROM after)
SELECT * EXCLUDE (b, a), CAST(sum(b) AS BIGINT) AS copies_before, CAST(sum(a) AS BIGINT) AS copies_after
FROM held GROUP BY ALL HAVING sum(b) <> sum(a)"""
