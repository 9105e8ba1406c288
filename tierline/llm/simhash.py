"""Near-duplicate groups from SimHash fingerprints and multi-index hashing.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it set. Texts whose fingerprints differ in few bits are
linked, and linked texts form groups.

The search splits a fingerprint into two segments, with a table of fingerprints
for each. Of two near fingerprints, one segment differs in at most half the bits:
every fingerprint enumerates the small Hamming ball around each of its segments,
fetches the table entries under those values, and complete distances are checked.

A large family of near copies shares a whole segment and crowds one entry, where
fetching would give all its pairs. Fingerprints of crowded entries are therefore
told apart by the other segment too: they meet under whole values near to them,
of which each has few fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.tables import id_and_text, slices, utf8, written
from tierline.operators.graph import connected_components

BITS = 64
SEGMENT = BITS // 2
#: Fingerprints that a table entry holds at most; entries with more are split by the other segment.
CROWDED = 64
HASH_SEED = 42
#: Shingles whose bits are counted at a time; bounds memory on very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text: A-Z lower-cased, words between white space, repeats counted."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every row; a text without words has 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text, shingle) for text in utf8(batch.column(1))]
            signed = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def ball(radius: int, bits: int = BITS) -> list[int]:
    """Every change of at most ``radius`` of ``bits`` bits, as a signed 64-bit mask."""
    masks = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def segment_tables(prints: DataFrame) -> DataFrame:
    """(segment, value, fingerprint): each fingerprint once in the table of each segment."""
    values = F.array(F.shiftrightunsigned("fingerprint", SEGMENT), F.col("fingerprint").bitwiseAND((1 << SEGMENT) - 1))
    return prints.select(F.posexplode(values).alias("segment", "value"), "fingerprint")


def near_links(prints: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints at most ``max_bits`` apart.

    A pair is found in the tables if either fingerprint's entry is not crowded,
    for each looks up the other's.
    """
    tables = written(segment_tables(prints), "simhash-segments")
    sizes = tables.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("size"))
    full = sizes.filter(F.col("size") > crowded).select("segment", "value")
    open_entries = tables.join(full, ["segment", "value"], "left_anti").withColumnRenamed("fingerprint", "dst")
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in ball(max_bits // 2, SEGMENT)])).alias("mask")
    asked = tables.select("segment", "value", F.col("fingerprint").alias("src"), masks).select(
        "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"), "src"
    )
    # ``asked`` has many rows for each of the table's, which size estimates miss: it must never be sent to all tasks.
    fetched = (
        asked.join(open_entries.hint("merge"), ["segment", "value"])
        .filter((F.col("src") != F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    )
    families = tables.join(full, ["segment", "value"], "left_semi").select("fingerprint").distinct()
    return fetched.unionByName(family_links(families, max_bits)).distinct()


def family_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect near fingerprints of large families without listing their pairs.

    Two fingerprints that close have a value between them, at most half the
    distance (rounded down) from one and the rest from the other. Under each
    value the smallest fingerprint of the inner ball is linked to all others,
    which keeps every group connected.
    """
    inner, outer = max_bits // 2, max_bits - max_bits // 2
    masks = F.explode(F.array(*[F.lit(m) for m in ball(outer)])).alias("mask")
    entries = prints.select("fingerprint", masks).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"),
        (F.bit_count("mask") <= inner).alias("inner"),
    )
    hub = F.min(F.when(F.col("inner"), F.col("fingerprint"))).over(Window.partitionBy("value"))
    return (
        entries.withColumn("hub", hub)
        .filter(F.col("hub") != F.col("fingerprint"))
        .filter(F.bit_count(F.col("hub").bitwiseXOR(F.col("fingerprint"))) <= max_bits)
        .select(F.col("fingerprint").alias("src"), F.col("hub").alias("dst"))
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id column, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id among the rows reachable over links of at most ``max_bits`` differing
    bits. Texts without words (NULL, empty, blank) share fingerprint 0 and are
    linked like any other. Repeated rows each get their own result row, NULL
    ids never name a group unless it holds no other id, and an empty table
    gives an empty result. Other columns of ``docs`` are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "simhash")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    parts = connected_components(near_links(distinct, max_bits)).select(
        F.col("node").alias("fingerprint"), "component"
    )
    named = distinct.join(parts, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group, one row per id.

    Rows with a NULL id can't be named as the one to keep or drop, and stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, max_bits)
    # An id on several rows stays only if none of them belongs to a group with a smaller one.
    first = groups.groupBy(id_col).agg(F.min("component_id").alias("component_id"))
    named = first.filter(F.col(id_col) == F.col("component_id")).select(id_col)
    kept = docs.join(named, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.filter(F.col(id_col).isNull())).select(*docs.columns)
