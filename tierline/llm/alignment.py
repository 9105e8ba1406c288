"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into intervals. Where a token of one and a
token of the other end at the same byte, a group ends: all tokens are sorted by
their start, the furthest end so far is kept, and a group breaks where a start
reaches it. Within groups every overlap of two tokens is a link. How often two
ids are linked in the whole corpus tells which tokens correspond to each other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.byte_bpe import WHITE, Encoder, byte_ranks
from tierline.llm.tables import id_and_text, slices, written

BLANK = "▁"  # how sentencepiece writes a blank
#: A blank and all that follows up to a blank behind another character.
STRETCH = f" [{WHITE}]*+(?:[^{WHITE}]++(?:[{WHITE[1:]}][{WHITE}]*+)?+)*+"
#: Stretches of text whose alignment a worker remembers before it starts afresh.
MOST_STRETCHES = 150_000
#: Most frequent id pairs that every worker holds; links of the other pairs are counted by a join.
FREQUENT_PAIRS = 1 << 20


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group number of every interval; a new group begins where a start reaches all ends before it."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks)
    return groups


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in A, in B) of all overlapping tokens of two gapless sequences, from their ends."""
    a_starts, b_starts = np.r_[0, a_ends[:-1]], np.r_[0, b_ends[:-1]]
    first = np.searchsorted(b_ends, a_starts, side="right")
    count = np.searchsorted(b_starts, a_ends, side="left") - first
    before = np.cumsum(count) - count
    return np.repeat(np.arange(len(a_ends)), count), np.arange(count.sum()) + np.repeat(first - before, count)


#: n_a, n_b, n_groups, n_links, groups, and the linked ids of A and of B.
Alignment = tuple[int, int, int, int, str, bytes, bytes]
#: A text that a tokenizer changes; it has no tokens.
CHANGED: Alignment = (0, 0, 0, 0, "", b"", b"")


def linked_ids(n_links: pa.Array, links: pa.Array) -> np.ndarray:
    """The numbers in a column ``link_a`` or ``link_b``, one after another."""
    data, total = b"".join(links.to_pylist()), pc.sum(n_links).as_py()
    return np.frombuffer(data, f"<u{len(data) // total}").astype(np.int64) if total else np.empty(0, np.int64)


class Aligner:
    """Aligns texts; A is a byte-level BPE tokenizer and B a sentencepiece model.

    No token of either holds a blank after another character, so texts are cut
    there and equal stretches are aligned once. Vocabularies in which B has such
    tokens take whole texts.
    """

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = Encoder(ranks, {}), SentencePieceProcessor(model_proto=model)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.b_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(k) else piece.replace(BLANK, " ").encode()
            for k, piece in enumerate(pieces)
        ]
        self.blank = self.b.piece_to_id(BLANK)
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        self.link_type = np.dtype("<u2" if max(len(self.a_sizes), len(self.b_sizes)) <= 1 << 16 else "<u4")
        self.stretches = re.compile("(?s).+" if any(BLANK in piece.lstrip(BLANK) for piece in pieces) else STRETCH)
        # Decimal ids after each separator: A's tokens first, then B's.
        self.shown = [mark + str(k) for mark in ("", ";", ",") for k in range(len(self.a_sizes))]
        self.shown_b = len(self.shown)
        self.shown += [mark + str(k) for mark in ("|", ",") for k in range(len(self.b_sizes))]
        self.known = {"": CHANGED}

    def align(self, texts: list[str]) -> list[Alignment]:
        """Every text's tokens; a text that a tokenizer changes, or an empty one, has none."""
        cut = [self.stretches.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > MOST_STRETCHES:
            self.known = {"": CHANGED}
        new = set().union(*cut) - self.known.keys()
        # A blank after white space may belong to it, so such a stretch doesn't go before another one.
        alone = [stretch for stretch in new if stretch[-1].isspace()]
        for stretches in (list(new.difference(alone)), *([stretch] for stretch in alone)):
            self.known.update(zip(stretches, self.stretches_aligned(stretches)))
        found = []
        for stretches in cut:
            n_a, n_b, n_groups, n_links, groups, link_a, link_b = zip(*map(self.known.__getitem__, stretches or [""]))
            found.append(
                (sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), b"".join(link_a), b"".join(link_b))
                if all(n_a) else CHANGED
            )
        return found

    def stretches_aligned(self, texts: list[str]) -> Iterable[Alignment]:
        """The alignment of texts that begin with a blank; A reads them as one text, B is faster on short ones."""
        if not texts:
            return []
        whole = "".join(texts)
        a = self.a.ids(whole).astype(np.int64)
        # B adds the first blank itself, but not to an empty text.
        each_b = [ids or [self.blank] for ids in self.b.encode([text[1:] for text in texts], num_threads=1)]
        b = list(chain.from_iterable(each_b))
        # A's tokens are slices of the text's bytes. B may change the text.
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole.encode():
            if len(texts) == 1:
                return [CHANGED]
            half = len(texts) // 2
            return [*self.stretches_aligned(texts[:half]), *self.stretches_aligned(texts[half:])]
        b = np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        to_b = np.cumsum([0, *map(len, each_b)])
        to_a = np.r_[0, np.searchsorted(a_ends, b_ends[to_b[1:] - 1], side="right")]
        group = coalesced(np.r_[a_ends - self.a_sizes[a], b_ends - self.b_sizes[b]], np.r_[a_ends, b_ends])

        # Tokens in the order of their groups, A's before B's, each with its separator.
        order = np.argsort(2 * group + np.repeat([0, 1], [len(a), len(b)]), kind="stable")
        from_b = order >= len(a)
        opens = np.ones(len(order), bool)
        opens[1:] = (group[order][1:] != group[order][:-1]) | (from_b[1:] != from_b[:-1])
        mark = np.where(from_b, np.where(opens, 0, 1), np.where(opens, 1, 2))
        starts = (to_a + to_b).tolist()
        mark[starts[:-1]] = 0
        base = np.where(from_b, self.shown_b + mark * len(self.b_sizes), mark * len(self.a_sizes))
        shown = (base + np.r_[a, b][order]).tolist()
        groups = ["".join(map(self.shown.__getitem__, shown[start:end])) for start, end in zip(starts, starts[1:])]
        n_groups = np.diff(np.r_[-1, group[to_a[1:] - 1]])

        at_a, at_b = overlaps(a_ends, b_ends)
        first_links = np.searchsorted(at_a, to_a)
        cuts = (self.link_type.itemsize * first_links).tolist()
        links = [
            [ids[start:end] for start, end in zip(cuts, cuts[1:])]
            for ids in (a[at_a].astype(self.link_type).tobytes(), b[at_b].astype(self.link_type).tobytes())
        ]
        return zip(np.diff(to_a).tolist(), np.diff(to_b).tolist(), n_groups.tolist(), np.diff(first_links).tolist(), groups, *links)


def align(
    docs: DataFrame, byte_tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
    show: Callable[[str], str] = str,
) -> DataFrame:
    """Aligned tokens of every row of ``docs``.

    Returns the id column, n_a, n_b, n_groups and n_links; ``groups``, the ids of every
    group as ``a1,a2|b1;a3|b2,b3``; and ``link_a`` and ``link_b``, the ids of all
    overlapping tokens as little-endian numbers, which ``linked_ids`` reads. ``show`` may turn the groups of a text into a shorter
    form before they leave the worker. A is the byte-level tokenizer, reading the text after a
    blank, B the sentencepiece model, which adds that blank itself. Strings of
    special tokens are ordinary text. A text that is NULL or empty, or whose
    bytes a tokenizer changes, has no tokens: its counts are 0 and its groups
    empty. Repeated rows give repeated results, an empty table an empty one, and
    other columns are ignored.
    """
    ranks, _ = byte_ranks(json.loads(byte_tokenizer_json))
    given = docs.sparkSession.sparkContext.broadcast((ranks, piece_model))
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "link_a", "link_b"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*given.value)
        for batch in slices(batches, 100):
            *counts, groups, link_a, link_b = zip(*aligner.align(batch.column(1).to_pylist()))
            columns = [*(pa.array(c, pa.int64()) for c in counts), pa.array(map(show, groups), pa.string())]
            columns += [pa.array(ids, pa.binary()) for ids in (link_a, link_b)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, link_a binary, link_b binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): links of every id pair in the corpus; ``best`` marks the highest count of its B id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            a, b = (linked_ids(batch.column(0), batch.column(k)) for k in (1, 2))
            pairs, count = np.unique(a << 32 | b, return_counts=True)
            columns = [(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), count]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n"])

    parts = aligned.select("n_links", "link_a", "link_b").mapInArrow(run, "a int, b int, n long")
    counts = written(parts.groupBy("a", "b").agg(F.sum("n").alias("count")), "token-pairs")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with what the whole corpus tells about them.

    Adds n_best, the links whose pair has the highest count of its B
    id; and count_sum, the counts of all links added up. The most frequent pairs
    are looked up where the links are; links of all other pairs are joined.
    """
    kept = [c for c in aligned.columns if c not in ("link_a", "link_b")]
    stored = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = written(pair_counts(stored), "token-pair-counts")
    top = pairs.orderBy(F.desc("count"), "a", "b").limit(FREQUENT_PAIRS).toArrow()
    a, b, count, best = (column.to_numpy().astype(np.int64) for column in top.columns)
    keys = a << 32 | b
    order = np.argsort(keys)
    # No pair is -1; with it the table is never empty.
    frequent = aligned.sparkSession.sparkContext.broadcast([np.r_[first, v[order]] for first, v in ((-1, keys), (0, count), (0, best))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, count, best = frequent.value
        for batch in slices(batches):
            a, b = (linked_ids(batch.column(1), batch.column(k)) for k in (2, 3))
            sizes = batch.column(1).to_numpy()
            links = a << 32 | b
            at = np.searchsorted(keys, links, side="right") - 1
            known = keys[at] == links
            ends = np.cumsum(sizes)

            def added(values: np.ndarray) -> np.ndarray:
                total = np.r_[0, np.cumsum(values)]
                return total[ends] - total[ends - sizes]

            sums = [added(np.where(known, values[at], 0)) for values in (best, count)]
            rest = np.r_[0, np.cumsum(~known)][np.r_[0, ends]].astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(rest), pa.array(links[~known]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), others], ["row", "n_best", "count_sum", "others"])

    found = written(
        stored.select("row", "n_links", "link_a", "link_b").mapInArrow(
            run, "row long, n_best long, count_sum long, others array<long>"
        ),
        "link-counts",
    )
    other = found.select("row", F.explode("others").alias("pair")).join(
        pairs.withColumn("pair", F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long"))), "pair"
    )
    sums = found.drop("others").unionByName(
        other.select("row", F.col("best").cast("long").alias("n_best"), F.col("count").alias("count_sum"))
    ).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    return stored.select("row", *kept).join(sums, "row").drop("row")
