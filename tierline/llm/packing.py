"""Best-fit packing of documents into fixed-length training sequences.

Planning works on the histogram of piece lengths, which has at most as many
entries as a sequence has tokens, never on the documents: best-fit decreasing
places whole runs of equally long pieces at once. The plan is then turned into
numbered slots per length, and each piece takes the slot that has its rank
within its length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.byte_bpe import Encoder, byte_ranks
from tierline.llm.tables import id_and_text, slices, written

#: Rows numbered together within one length.
RANK_BLOCKS = 256
#: Slots of one planned pattern made by one row.
SLOT_RUN = 4096


def pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: id, piece, start, length, ids_crc32.

    ``tokenizer_json`` is the definition of a byte-level BPE tokenizer whose ids
    follow the order of its merges. Each document ends with
    ``end_id``. A document that fits stays whole; a longer one is cut so that
    only its first piece may be shorter than ``capacity``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(byte_ranks(json.loads(tokenizer_json)))
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabulary.value)
        for batch in slices(batches, 200):
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.ids(text).astype("<u4").tobytes() + end
                total = len(ids) // 4
                stop, start, piece = (total - 1) % capacity + 1, 0, 0
                while start < total:
                    part = ids[4 * start : 4 * stop]
                    rows.append((row, piece, start, stop - start, zlib.crc32(part)))
                    start, stop, piece = stop, stop + capacity, piece + 1
            row, *rest = (np.array(c, dtype=np.int64) for c in zip(*rows))
            columns = [batch.column(0).take(pa.array(row)), pa.array(rest[0].astype(np.int32)), *map(pa.array, rest[1:])]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing over length counts: (number of equal sequences, lengths in each).

    The longest pieces come first. Each run of equal pieces fills the open
    sequences with the least free space that fits it, as many pieces as fit
    into each; what is left opens new sequences.
    """
    free: dict[int, list[tuple[int, list[int]]]] = {}
    spaces: list[int] = []

    def put(space: int, count: int, lengths: list[int]) -> None:
        if space not in free:
            free[space] = []
            insort(spaces, space)
        free[space].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                count, lengths = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
            else:
                space, count, lengths = capacity, left, []
            each = min(space // length, left)
            filled = min(count, left // each)
            if filled < count and lengths:
                put(space, count - filled, lengths)
            put(space - each * length, filled, lengths + [length] * each)
            left -= filled * each
    return [(count, lengths) for group in free.values() for count, lengths in group]


def slots(patterns: list[tuple[int, list[int]]]) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Runs of slots (length, first rank, first sequence, sequences, offset), and the number of sequences."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, count, offset))
            taken[length], offset = rank + count, offset + length
        sequence += count
    return rows, sequence


def ranked(rows: DataFrame) -> DataFrame:
    """``rank`` from 0 within each length, numbered in blocks so that a common length is split."""
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("id", "start"), F.lit(RANK_BLOCKS)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "block").orderBy("id", "start", "ids_crc32")
    numbered = blocked.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(starts, ["length", "block"]).withColumn("rank", F.col("first") + F.col("place")).drop(
        "block", "first", "place"
    )


def pack(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id column, piece, start (tokens of the
    document before it), length, ids_crc32, sequence_id and offset (its place
    in the sequence; pieces follow each other without gaps from 0). A NULL text
    counts as empty and still takes its end token. Repeated rows are packed
    each on their own, an empty table gives an empty result, and other columns
    of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    cut = written(pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col), "packing")
    histogram = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs, _ = slots(plan(histogram, capacity))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(count - 1) div {SLOT_RUN}")))
    planned = (
        spark.createDataFrame(runs, "length long, first long, sequence long, count long, offset long")
        .withColumn("run", parts)
        .withColumn("k", F.explode(F.expr(f"sequence(run * {SLOT_RUN}, least(count, (run + 1) * {SLOT_RUN}) - 1)")))
        .select("length", (F.col("first") + F.col("k")).alias("rank"), (F.col("sequence") + F.col("k")).alias("sequence_id"), "offset")
    )
    return ranked(cut).join(planned, ["length", "rank"]).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
