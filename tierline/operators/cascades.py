"""Deletions and renames carried through all levels of tables that reference the changed one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.integrity import Reference


def _new(column: str) -> str:
    return f"new_{column}"


def accepted_changes(
    parent: DataFrame, keys: Sequence[str], changes: DataFrame, restricted: Sequence[tuple[DataFrame, Sequence[str]]] = ()
) -> DataFrame:
    """``changes`` with the ``reason`` why each is refused, NULL if it is not.

    ``changes`` holds distinct ``keys`` of ``parent`` and their new values
    (new_<key>; all NULL: the row is deleted). A change is 'referenced' if a
    ``restricted`` table (with its referencing columns) names the key, and a
    rename is 'taken' if ``parent`` holds its new key or another rename wants it.
    """
    new = [_new(k) for k in keys]
    for number, (child, columns) in enumerate(restricted):
        named = child.select(*[F.col(c).alias(k) for c, k in zip(columns, keys)]).dropna().distinct()
        changes = changes.join(named.withColumn(f"held_{number}", F.lit(True)), list(keys), "left")
    held = parent.select(*[F.col(k).alias(n) for k, n in zip(keys, new)]).dropna().distinct().withColumn("taken", F.lit(True))
    wanted = changes.dropna(subset=new).groupBy(*new).agg((F.count(F.lit(1)) > 1).alias("wanted"))
    judged = changes.join(held, new, "left").join(wanted, new, "left")
    no = F.lit(False)
    reason = F.when(F.coalesce(*[F.col(f"held_{k}") for k in range(len(restricted))], no), "referenced").when(
        F.coalesce("taken", no) | F.coalesce("wanted", no), "taken"
    )
    return judged.select(*keys, *new, reason.alias("reason"))


def levels(references: Sequence[Reference], changed: str) -> list[str]:
    """Tables reached from ``changed``, each after all tables that it references among them."""
    reached, order = {changed}, []
    while more := {r.child for r in references if r.parent in reached} - reached:
        reached |= more
    while len(order) < len(reached):
        ready = [t for t in sorted(reached - set(order)) if all(r.parent in order for r in references if r.child == t and r.parent in reached)]
        if not ready:
            raise ValueError(f"references between {sorted(reached - set(order))} form a circle")
        order += ready
    return order


def cascade(
    tables: Mapping[str, DataFrame], references: Sequence[Reference], changed: str, keys: Sequence[str], changes: DataFrame
) -> dict[str, DataFrame]:
    """All tables that ``changes`` reaches over cascading ``references``, as they are afterwards.

    ``changes`` holds ``keys`` of the table ``changed`` with their new values, as in
    ``accepted_changes``. A row that references a deleted row goes; one that
    references a renamed key takes the new one, and is then a changed row for the
    tables that reference it. Referenced columns are unique in their table. References with a NULL part point nowhere. Only the
    distinct changed keys of a table are joined with its children.
    """
    after: dict[str, DataFrame] = {}
    marked: dict[str, DataFrame] = {}
    first = changes.withColumn("gone", F.greatest(F.lit(False), *[F.col(_new(k)).isNull() for k in keys]))
    for name in levels(references, changed):
        table, columns = tables[name], tables[name].columns
        incoming = [(first, list(keys), list(keys))] if name == changed else []
        for r in references:
            if r.child == name and r.parent in marked:
                incoming.append((marked[r.parent], list(r.parent_columns), list(r.child_columns)))
        rows, renamed = table, {}
        for number, (source, parent_columns, own) in enumerate(incoming):
            told = source.select(
                *[F.col(p).alias(c) for p, c in zip(parent_columns, own)],
                *[F.col(_new(p)).alias(f"{number}_{c}") for p, c in zip(parent_columns, own)],
                F.col("gone").alias(f"{number}_gone"),
            ).dropna(subset=own).distinct()
            rows = rows.join(told, own, "left")
            for c in own:
                renamed.setdefault(c, []).append(F.col(f"{number}_{c}"))
        gone = F.greatest(F.lit(False), *[F.coalesce(f"{n}_gone", F.lit(False)) for n in range(len(incoming))])
        new = {c: F.coalesce(*renamed.get(c, []), F.col(c)) for c in columns}
        rows = rows.select(*columns, *[value.alias(_new(c)) for c, value in new.items()], gone.alias("gone"))
        after[name] = rows.filter(~F.col("gone")).select(*[F.col(_new(c)).alias(c) for c in columns])
        differs = reduce(lambda a, b: a | b, [~F.col(_new(c)).eqNullSafe(F.col(c)) for c in columns])
        marked[name] = rows.filter(F.col("gone") | differs)
    return after
