"""Token counts of texts from a BPE vocabulary compiled into a finite-state transducer.

A byte-pair encoding looks as if it needed the whole text, yet the encoding of
a prefix changes only near its end when a character is added. The transducer
reads one character at a time. Its state holds what later characters can still
change: for each vocabulary piece that may be under way, the last token before
it and how many tokens the text would have had there. Each transition says how
many tokens the character adds (negative where pieces merge), so the counts
along a text's path sum to its number of tokens. States are made when a text
first reaches them.

A long text is read in chunks. A character that no piece continues across sends
every state to the same one, so a chunk's map from entry state to exit state
and count is known but for the characters before the first such place. Maps are
composed pairwise in a prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import id_and_text, slices

SPACE = "▁"  # how the vocabulary writes a blank
CHUNK = 1 << 15
#: States kept by a worker before it starts afresh.
MOST_STATES = 250_000
#: Words whose counts a worker remembers.
MOST_WORDS = 250_000


class Piece(NamedTuple):
    """How a text is merged on its own.

    ``ranks`` are its merges in their order; ``first`` and ``last`` the symbols
    at its two ends before each merge and after the last one. ``whole`` says
    that one symbol remains.
    """

    ranks: list[float]
    first: list[str]
    last: list[str]
    whole: bool


class Vocabulary:
    """Ranks of the pieces that merges may make; a lower rank merges first."""

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        ordered = sorted(pieces, key=lambda p: -p[1])
        self.rank = {piece: n for n, (piece, _) in enumerate(ordered)}
        self.prefixes = {piece[:k] for piece in self.rank for k in range(1, len(piece) + 1)}
        self.merged = lru_cache(maxsize=1 << 16)(self._merged)

    def _merged(self, text: str) -> Piece:
        symbols, ranks, first, last = list(text), [], [text[0]], [text[-1]]
        while len(symbols) > 1:
            best, at = min((self.rank.get(a + b, inf), k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if best == inf:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            ranks.append(best)
            first.append(symbols[0])
            last.append(symbols[-1])
        return Piece([*ranks, inf], first, last, len(symbols) == 1)

    def together(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` are the two tokens that encode the text they form.

        Merges on either side go on in the order of their ranks. The two are
        tokens unless the symbols that meet at the border merge first.
        """
        b = self.merged(right)
        if not left or not b.whole:
            return b.whole
        a, i, j = self.merged(left), 0, 0
        while True:
            across = self.rank.get(a.last[i] + b.first[j], inf)
            if across < a.ranks[i] and across <= b.ranks[j]:
                return False
            if a.ranks[i] == b.ranks[j] == inf:
                return True
            if a.ranks[i] <= b.ranks[j]:
                i += 1
            else:
                j += 1


class State(dict):
    """A state; as a dictionary it maps the next character to the next state.

    ``open`` lists, longest first, the starts of pieces under way: (characters
    so far, last token before them, tokens before them minus tokens now).
    ``adds`` is the number of tokens that entering the state adds.
    """

    __slots__ = ("machine", "open", "adds")

    def __missing__(self, char: str) -> State:
        state = self[char] = self.machine.step(self, char)
        return state


class Transducer:
    """Counts the tokens of texts; its transitions are compiled on first use."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state((("", "", 0),), 0)
        self.blank = self.start[" "]
        self.words = WordCounts(self)

    def state(self, open_: tuple, adds: int) -> State:
        key = (open_, adds)
        if key not in self.states:
            made = self.states[key] = State()
            made.machine, made.open, made.adds = self, open_, adds
        return self.states[key]

    def step(self, state: State, char: str) -> State:
        vocabulary = self.vocabulary
        char = SPACE if char == " " else char
        if char not in vocabulary.prefixes:
            # No piece has this character: it becomes its bytes, and nothing reaches across it.
            cost = 1 if char in vocabulary.rank else len(char.encode())
            return self.state((("", "", 0),), cost)
        grown = [(text + char, last, count) for text, last, count in state.open if text + char in vocabulary.prefixes]
        if not grown or (len(grown) == 1 and len(grown[0][0]) == 1):
            # Only pieces that begin here are under way; the token before may still merge
            # with nothing, for a merge over the border would be such a piece itself.
            return self.state(((char, "", -1), ("", char, 0)), 1)
        for text, last, count in grown:
            if (text in vocabulary.rank or len(text) == 1) and vocabulary.together(last, text):
                adds = count + 1
                break
        open_ = tuple((t, p, n - adds) for t, p, n in grown) + (("", text, 0),)
        return self.state(open_, adds)

    def read(self, state: State, text: str) -> tuple[State, int]:
        """The state after ``text`` and the tokens it adds."""
        count = 0
        for char in text:
            state = state[char]
            count += state.adds
        return state, count


    def read_words(self, text: str) -> tuple[State, int]:
        """As ``read`` from ``blank``, the state after any blank that follows another character.

        Each single blank leads back to that state, so what a word adds with
        the blank after it is the same everywhere.
        """
        if text[:1] == " " or "  " in text or SPACE in text:
            return self.read(self.blank, text)
        *words, rest = text.split(" ")
        state, count = self.read(self.blank, rest)
        return state, count + sum(map(self.words.__getitem__, words))


class WordCounts(dict):
    """Tokens that a word and the blank after it add to a text, filled on first use."""

    __slots__ = ("machine",)

    def __init__(self, machine: Transducer):
        self.machine = machine

    def __missing__(self, word: str) -> int:
        count = self.machine.read(self.machine.blank, word)[1] + 1
        if len(self) < MOST_WORDS:
            self[word] = count
        return count


class ChunkMap(NamedTuple):
    """What a chunk does to any entry state.

    ``head`` holds the characters up to the first that settles the state (all
    characters if none does); from there on the chunk ends in ``exit`` and adds
    ``count`` tokens whatever the entry state was.
    """

    head: str
    exit: State | None
    count: int


def chunk_map(machine: Transducer, text: str) -> ChunkMap:
    state = machine.start
    for at, char in enumerate(text):
        # A blank after another character settles every state, as does a character without pieces.
        if at and char == " " and text[at - 1] not in (" ", SPACE):
            return ChunkMap(text[: at + 1], *machine.read_words(text[at + 1 :]))
        if char != " " and char not in machine.vocabulary.prefixes:
            return ChunkMap(text[: at + 1], *machine.read(machine.start[char], text[at + 1 :]))
    return ChunkMap(text, None, 0)


def compose(machine: Transducer, first: ChunkMap, second: ChunkMap) -> ChunkMap:
    """The map of two chunks in a row."""
    if first.exit is None:
        return ChunkMap(first.head + second.head, second.exit, second.count)
    state, count = machine.read(first.exit, second.head)
    return ChunkMap(first.head, state if second.exit is None else second.exit, first.count + count + second.count)


def scan(machine: Transducer, maps: list[ChunkMap]) -> list[ChunkMap]:
    """Maps from the text's start to the end of each chunk, by pairwise composition."""
    reach = 1
    while reach < len(maps):
        maps = maps[:reach] + [compose(machine, a, b) for a, b in zip(maps, maps[reach:])]
        reach *= 2
    return maps


def count_tokens(machine: Transducer, text: str) -> int:
    """Tokens of ``text`` with the blank that the vocabulary puts before it; none if it is empty."""
    if not text:
        return 0
    if len(machine.states) > MOST_STATES:
        machine.reset()
    chunks = [text[k : k + CHUNK] for k in range(0, len(text), CHUNK)]
    if len(chunks) == 1:
        return machine.blank.adds + machine.read_words(text)[1]
    whole = scan(machine, [chunk_map(machine, c) for c in chunks])[-1]
    return machine.blank.adds + machine.read(machine.blank, whole.head)[1] + whole.count


def vocabulary_of(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a serialized BPE model, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(processor.get_piece_size())
        if not (processor.is_control(n) or processor.is_byte(n) or processor.is_unknown(n) or processor.is_unused(n))
    ]


_machines: dict[int, Transducer] = {}


def token_counts(
    docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id column, n_bytes, n_tokens, over_limit) of every row.

    ``model`` is a serialized BPE model with byte fallback whose pieces hold a
    blank only at their start. A NULL text counts as empty and has no tokens;
    repeated rows and NULL ids are kept, other columns ignored, and an empty
    table gives an empty result.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary_of(model))
    key = hash(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _machines:  # kept while the worker lives
            _machines.clear()
            _machines[key] = Transducer(Vocabulary(pieces.value))
        machine = _machines[key]
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            counts = np.array([count_tokens(machine, t) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts)], ["id", "n_bytes", "n_tokens"])

    rows = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
