"""Near-duplicate groups by a chosen-path join of word-shingle sets.

Every distinct shingle set walks down several independent trees. In a node its
next branch is the shingle with the smallest value under the node level's hash
function, so two sets go the same way with the probability of their Jaccard
similarity. A node with few sets is compared exhaustively; a larger one branches
again, into two children per set so that its pairs keep meeting. Trees are
repeated until a pair at the threshold meets in one of them almost surely.

Comparing runs in two steps. Bit sketches find the sets that may have a partner
in their node; only those send their texts, whose full sets then decide. Within
a node links that join two sets already connected are left out, so a group of
thousands of copies gives thousands of links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import id_and_text, slices, utf8, whole_groups, written
from tierline.operators.graph import connected_components

#: Hash functions of a sketch; each gives one bit.
SKETCH_BITS = 512
#: Branchings below the first in one tree, each with a choice of two hash functions.
DEEPER = 4
#: A node is compared exhaustively up to this many sets and shingles.
NODE_SETS = 4096
NODE_SHINGLES = 10_000_000
#: Chance to miss a pair right at the threshold.
MISSED = 1e-4
#: Shingles hashed at a time; bounds memory on very long texts.
BLOCK = 256

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1 << 31, size=SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(1 << 32, size=SKETCH_BITS, dtype=np.uint32)


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles (A-Z lower-cased).

    A text with fewer words has its whole word sequence as the only shingle; one
    without words has none.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    return np.array(sorted({xxh64_intdigest(b" ".join(run)) for run in runs}), dtype=np.uint64)


def set_key(shingles: np.ndarray) -> bytes:
    """Equal for equal sets."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under every hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    smallest = np.full(SKETCH_BITS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), BLOCK):
        np.minimum(smallest, (short[start : start + BLOCK] * _FACTORS + _SHIFTS).min(axis=0), out=smallest)
    return smallest


def sketch(smallest: np.ndarray) -> bytes:
    """One bit per smallest value; equal values give equal bits."""
    return np.packbits((smallest * np.uint32(0x9E3779B1)) >> np.uint32(31) == 1).tobytes()


def trees_for(similarity: float) -> int:
    """Trees after which a pair at ``similarity`` stays apart with a chance of at most MISSED."""
    return ceil(log(MISSED) / log(1 - similarity))


def most_different_bits(similarity: float) -> int:
    """Sketch bits in which a pair at ``similarity`` differs at most, by four standard deviations."""
    p = (1 - similarity) / 2
    return ceil(SKETCH_BITS * p + 4 * sqrt(SKETCH_BITS * p * (1 - p)))


def described(docs: DataFrame, id_col: str, text_col: str, shingle: int, tokens: int) -> DataFrame:
    """(id, n_shingles, set_key, tokens, sketch) of every row; ``tokens`` steer it through the trees."""
    names = ["id", "n_shingles", "set_key", "tokens", "sketch"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, shingle) for text in utf8(batch.column(1))]
            smallest = [minwise(s) for s in sets]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) for s in sets], pa.binary()),
                pa.array([m[:tokens].astype(np.int64) for m in smallest], pa.list_(pa.int64())),
                pa.array([sketch(m) for m in smallest], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_shingles long, set_key binary, tokens array<long>, sketch binary")


def nodes(sets: DataFrame, trees: int) -> DataFrame:
    """(node, set_key) for every set in every node that is compared; no node exceeds the limits.

    Sets that still crowd a node after the last branching agree on all its
    tokens. They are dealt into parts, and every two parts meet in a node.
    """
    spread = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    rows = sets.select("set_key", "n_shingles", "tokens", spread).withColumn(
        "node", F.xxhash64("tree", F.expr("tokens[tree]"))
    )
    compared = None
    for level in range(DEEPER + 1):
        sizes = rows.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total")
        )
        parts = F.ceil(F.greatest(F.col("n") / NODE_SETS, F.col("total") / NODE_SHINGLES))
        counted = written(rows.join(sizes.filter("n > 1").withColumn("parts", parts).drop("n", "total"), "node"), "set-nodes")
        small = counted.filter("parts = 1").select("node", "set_key")
        compared = small if compared is None else compared.unionByName(small)
        crowded = counted.filter("parts > 1")
        if crowded.isEmpty():
            return compared
        if level < DEEPER:
            first = F.lit(trees * (1 + 2 * level)) + 2 * F.col("tree")
            branch = F.explode(F.array(first, first + 1)).alias("at")
            rows = crowded.select("set_key", "n_shingles", "tokens", "tree", "node", branch).withColumn(
                "node", F.xxhash64("node", "at", F.expr("tokens[at]"))
            ).drop("at")
    own, other = F.pmod(F.xxhash64("set_key"), F.col("parts")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = crowded.select("node", "set_key", own.alias("own"), other.alias("other")).select(
        F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "set_key"
    )
    return compared.unionByName(met)


def with_partner(members: DataFrame, most_bits: int) -> DataFrame:
    """The rows (node, set_key, sketch) that differ in few sketch bits from another row of their node."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            node = batch.column(0).to_numpy()
            bits = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint64).reshape(len(node), -1)
            found = np.zeros(len(node), bool)
            at = np.arange(len(node))
            for step in range(1, len(node)):
                at = at[at < len(node) - step]
                at = at[node[at] == node[at + step]]
                if not len(at):
                    break
                near = at[np.bitwise_count(bits[at] ^ bits[at + step]).sum(axis=1) <= most_bits]
                found[near] = found[near + step] = True
            yield batch.select([0, 1]).filter(pa.array(found))

    return members.repartition("node").sortWithinPartitions("node").mapInArrow(run, "node long, set_key binary")


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (later, earlier) that connect all sets whose intersection is ``percent`` of their union or more."""
    if len(sets) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(held)
    part = np.arange(len(sets))
    for k, stop in enumerate(np.cumsum(sizes)):
        own = token[stop - sizes[k] : stop]
        common = np.bincount(np.concatenate([postings[ends[t] - held[t] : ends[t]] for t in own]), minlength=len(sets))[:k]
        near = np.flatnonzero(100 * common >= percent * (sizes[:k] + sizes[k] - common))
        for other in near[np.unique(part[near], return_index=True)[1]]:
            yield k, int(other)
            part[part == part[other]] = part[k]


def links(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (src, dst) between the set keys of the rows (node, set_key, text), decided on full sets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            node, keys = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            texts = batch.column(2)
            found: list[tuple[bytes, bytes]] = []
            borders = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1), len(node)]
            for start, stop in zip(borders, borders[1:]):
                sets = [shingle_set(text, shingle) for text in utf8(texts.slice(start, stop - start))]
                # Another text under the same id is not the one that the key names.
                right = [k for k, s in enumerate(sets) if set_key(s) == keys[start + k]]
                pairs = linked_sets([sets[k] for k in right], percent)
                found += [(keys[start + right[a]], keys[start + right[b]]) for a, b in pairs]
            src, dst = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], ["src", "dst"])

    return members.repartition("node").sortWithinPartitions("node", "set_key").mapInArrow(run, "src binary, dst binary")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """(id column, n_shingles, component_id, kept) of every row of ``docs``.

    Rows are linked if the intersection of their shingle sets is at least
    ``percent`` of the union. ``component_id`` is the smallest id reachable over
    links, the row's own included, and ``kept`` marks the rows that carry it. A
    text without words (NULL, empty, blank) has no shingles and no links.
    Repeated rows are linked like copies; a NULL id never names a group unless
    it holds no other id. An empty table gives an empty result and other columns
    are ignored.
    """
    trees = trees_for(percent / 100)
    rows = written(described(docs, id_col, text_col, shingle, trees * (1 + 2 * DEEPER)), "set-join")
    filled = rows.filter("n_shingles > 0")
    first = filled.groupBy("set_key").agg(F.min("id").alias("first_id"))
    sets = written(filled.dropDuplicates(["set_key"]).drop("id").join(first, "set_key"), "distinct-sets")

    members = nodes(sets.select("set_key", "n_shingles", "tokens"), trees)
    near = written(
        with_partner(members.join(sets.select("set_key", "sketch"), "set_key").select("node", "set_key", "sketch"),
                     most_different_bits(percent / 100)),
        "set-partners",
    )
    named = near.join(sets.select("set_key", F.col("first_id").alias("id")), "set_key")
    texts = named.join(id_and_text(docs, id_col, text_col), "id").select("node", "set_key", "text")
    parts = connected_components(links(texts, shingle, percent)).withColumnRenamed("node", "set_key")

    groups = sets.select("set_key", "first_id").join(parts, "set_key", "left")
    groups = groups.withColumn("component", F.coalesce("component", "set_key"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named_groups = groups.join(smallest, "component").select("set_key", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return rows.select("id", "n_shingles", "set_key").join(named_groups, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(False)).alias("kept")
    )
