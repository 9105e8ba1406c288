"""Toxicity scores from a learned lexicon, misspellings and quotation included.

The lexicon holds words that mark toxic training texts, and stems that such
words begin with. A Levenshtein automaton is intersected with the trie of its
terms: a state is a set of (trie node, edits so far), made when a word first
leads to it, so one pass over a word finds every term within one edit: a letter
more, less or changed, or two neighbours swapped. Words with characters such as
``*`` or ``.`` put among their letters are looked up as a whole too. Each match is scored by its window of neighbouring characters: a term between
quotation marks counts as quoted rather than said. A logistic model weighs the
kinds of matches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import id_and_text, slices, written

WORD = re.compile(r"[^\W_]+")
#: Words joined by characters that may mask a letter or part a word.
MASKED = re.compile(r"(?<![^\W_])[^\W_]++(?:[*.@$#!-][^\W_]++)+")
STEM_LENGTHS = (4, 5, 6)
#: Words of at least this length may be misspelled by one edit; stems are matched as they are.
MISSPELLED_FROM = 5
#: Characters on each side of a match that are searched for quotation marks.
WINDOW = 60
OPENING, CLOSING = "\"“”„«»‹›", "\"”“«»‹›"
MOST_WORDS = 200_000
#: A term is at least so many times likelier in toxic texts, and follows so many different words there.
LEAST_RATIO, LEAST_CONTEXTS = 20.0, 5
#: What a term is; one can be both.
WHOLE, STEM = 1, 2
#: What the weights are drawn to: said, misspelled, quoted, quoted and misspelled.
PRIOR = np.array([4.0, 2.0, 0.8, 0.2])


#: A trie node, the edits so far, and the letter that must come next ("": any).
Place = tuple[str, int, str]


class Lexicon:
    """Terms as a trie; ``terms`` maps each to ``WHOLE``, ``STEM`` or their sum.

    ``ordinary`` words are no misspellings, however near to a term they are.
    """

    def __init__(self, terms: dict[str, int], ordinary: Iterable[str] = ()):
        self.terms = terms
        self.following: dict[str, set[str]] = {}
        for term in terms:
            for k, letter in enumerate(term):
                self.following.setdefault(term[:k], set()).add(letter)
        self.states: dict[tuple, Matcher] = {}
        self.start = self.state({("", 0, ""), *self.skipped("")}, None)
        self.words = WordMatches()
        self.words.lexicon = self
        self.words.update(dict.fromkeys(ordinary))

    def skipped(self, node: str) -> Iterator[Place]:
        """Places reached by leaving out one letter of a term."""
        return ((node + letter, 1, "") for letter in self.following.get(node, ()))

    def swapped(self, node: str, char: str) -> Iterator[Place]:
        """Places after ``char`` came one letter too early, which await the letter before it."""
        return ((node + letter + char, 1, letter) for letter in self.following.get(node, ()) if char in self.following.get(node + letter, ()))

    def state(self, places: Iterable[Place], stem: int | None) -> Matcher:
        key = (frozenset(places), stem)
        if key not in self.states:
            made = self.states[key] = Matcher()
            made.lexicon, made.places = self, key[0]
            made.stem = 0 if any(e == 0 and self.terms.get(n, 0) & STEM for n, e, _ in key[0]) else stem
            ends = [
                e for n, e, awaited in key[0]
                if not awaited and self.terms.get(n, 0) & WHOLE and (e == 0 or len(n) >= MISSPELLED_FROM)
            ]
            made.edits = min(ends + [made.stem] * (made.stem is not None), default=None)
        return self.states[key]


class Matcher(dict):
    """A state; as a dictionary it maps the next character to the next state.

    ``edits`` is the distance from the word read so far to the nearest term,
    ``None`` if there is no term within one edit.
    """

    __slots__ = ("lexicon", "places", "stem", "edits")

    def __missing__(self, char: str) -> Matcher:
        following, places = self.lexicon.following, set()
        for node, edits, awaited in self.places:
            if awaited:
                if char == awaited:
                    places.add((node, edits, ""))
                continue
            if char in following.get(node, ()):
                places.add((node + char, edits, ""))
                if edits == 0:
                    places.update(self.lexicon.skipped(node + char))
            if edits == 0:
                places.add((node, 1, ""))  # a letter too many
                places.update(self.lexicon.skipped(node))  # another letter
                places.update(self.lexicon.swapped(node, char))
        state = self[char] = self.lexicon.state(places, self.stem)
        return state


class WordMatches(dict):
    """Edits between a word and the nearest term (``None``: no match), remembered per word."""

    __slots__ = ("lexicon",)

    def __missing__(self, word: str) -> int | None:
        state = self.lexicon.start
        for char in word:
            state = state[char]
            if not state.places:
                break
        edits = state.edits if state.places else state.stem
        if len(self) < MOST_WORDS:
            self[word] = edits
        return edits


def quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks open before and close after ``text[start:end]`` within the window."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    opened = max(before.rfind(mark) for mark in OPENING)
    if opened < 0 or not any(mark in after for mark in CLOSING):
        return False
    return before[opened] != '"' or text.count('"', 0, start) % 2 == 1


def match_counts(lexicon: Lexicon, text: str) -> list[int]:
    """Matches in ``text`` by kind: said, misspelled, quoted, quoted and misspelled."""
    counts, edits_of, text = [0, 0, 0, 0], lexicon.words, text.lower()
    if any(edits_of[word] is not None for word in set(WORD.findall(text))):
        for found in WORD.finditer(text):
            if (edits := edits_of[found[0]]) is not None:
                counts[2 * quoted(text, found.start(), found.end()) + edits] += 1
    for found in MASKED.finditer(text):
        if edits_of[found[0]] is not None and all(edits_of[part] is None for part in WORD.findall(found[0])):
            counts[2 * quoted(text, found.start(), found.end()) + 1] += 1
    return counts


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, int]
    ordinary: frozenset[str]
    weights: np.ndarray
    bias: float


def _logistic(counts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias by Newton steps, drawn to ``PRIOR`` where the sample says little.

    Misspelled and quoted terms are rare in labelled texts. So the toxic texts
    also count as if their terms were all misspelled, which stays toxic, and as
    if they were all quoted, which doesn't.
    """
    abuse, none = counts[toxic == 1], np.zeros((toxic == 1).sum())
    said, misspelled = abuse[:, 0] + abuse[:, 2], abuse[:, 1] + abuse[:, 3]
    counts = np.vstack([counts, np.column_stack([none, said + misspelled, none, none]), np.column_stack([none, none, said, misspelled])])
    toxic = np.concatenate([toxic, none + 1, none])
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    rest = np.append(PRIOR, -3.0)
    w, pull = rest.copy(), np.array([1.0, 1.0, 1.0, 1.0, 0.1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (w - rest)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
    return w[:-1], float(w[-1])


def _terms(candidates: dict[str, int]) -> dict[str, int]:
    """The stems and words to keep, from the contexts of each (``stem*`` or ``word``).

    Words stay beside their stem, for only whole words are found misspelled.
    """
    kept: dict[str, int] = {}
    words = {c: n for c, n in candidates.items() if not c.endswith("*")}
    for stem in sorted((c[:-1] for c in candidates if c.endswith("*")), key=lambda s: (len(s), s)):
        longest = max((n for w, n in words.items() if w.startswith(stem)), default=0)
        covered = any(stem.startswith(k) for k in kept)
        if candidates[stem + "*"] > 1.5 * longest and not covered:
            kept[stem] = STEM
    return kept | {w: kept.get(w, 0) + WHOLE for w in words}


def fit(labelled: DataFrame, toxic_col: str = "toxic", text_col: str = "text") -> ToxicityModel:
    """Learn terms and weights from labelled texts.

    ``labelled`` should be bounded (a sample): one row per text of it, of four
    counts, is fitted on the driver. Copies of one text hardly support a term,
    for a term must follow several different words.
    """
    spark = labelled.sparkSession
    rows = written(
        labelled.select(F.col(toxic_col).cast("int").alias("toxic"), F.col(text_col).alias("text")).dropna(), "toxicity"
    )
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic_rows, other_rows = sizes.get(1, 0), sizes.get(0, 0)

    def forms(word: str) -> list[str]:
        return [word] + [word[:k] + "*" for k in STEM_LENGTHS if len(word) >= k]

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in slices(batches):
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic].update({f for w in set(WORD.findall(text.lower())) for f in forms(w)})
        for toxic, counts in seen.items():
            columns = [pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "term", "n"])

    inside, outside = (F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)) for k in (1, 0))
    ratio = (F.col("inside") / (toxic_rows + 1)) / ((F.col("outside") + 1) / (other_rows + 1))
    likely = (
        rows.mapInArrow(spread, "toxic int, term string, n long")
        .groupBy("term").agg(inside.alias("inside"), outside.alias("outside"))
        .filter((F.col("inside") >= LEAST_CONTEXTS) & (ratio >= LEAST_RATIO))
    )
    chosen = spark.sparkContext.broadcast({r["term"] for r in likely.select("term").collect()})

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = set()
            for text in batch.column(1).to_pylist():
                words = WORD.findall(text.lower())
                pairs |= {(f, before) for before, w in zip(["", *words], words) for f in forms(w) if f in chosen.value}
            terms, before = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(before, pa.string())], ["term", "before"])

    after = rows.filter("toxic = 1").mapInArrow(contexts, "term string, before string").distinct()
    found = after.groupBy("term").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_CONTEXTS).collect()
    terms = _terms({r["term"]: r["n"] for r in found})

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Lexicon(terms).words
        for batch in slices(batches):
            texts = [text.lower() for text in batch.column(1).to_pylist()]
            found = {w for text in texts for w in {*WORD.findall(text), *MASKED.findall(text)} if words[w] == 1}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])

    ordinary = frozenset(r["word"] for r in rows.filter("toxic = 0").mapInArrow(near, "word string").distinct().collect())
    counted = _counted(rows.select(F.col("toxic").alias("id"), "text"), terms, ordinary).collect()
    counts = np.array([r["counts"] for r in counted], dtype=float).reshape(-1, 4)
    weights, bias = _logistic(counts, np.array([r["id"] for r in counted], dtype=float))
    return ToxicityModel(terms, ordinary, np.maximum(weights, 0), bias)


def _counted(rows: DataFrame, terms: dict[str, int], ordinary: frozenset[str]) -> DataFrame:
    """(id, counts of matches by kind) of rows with ``id`` and ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast((terms, ordinary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*shared.value)
        for batch in slices(batches):
            counts = [match_counts(lexicon, text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.list_(pa.int64()))], ["id", "counts"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, counts array<long>")


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id column, score, predicted, and the number of matches of each kind) of every row.

    ``score`` is the probability of a toxic text, ``predicted`` whether it is at
    least one half. Texts without a match, NULL and empty ones included, get the
    share of toxic ones among such texts. Repeated rows and NULL ids are kept,
    other columns ignored, and an empty table gives an empty result.
    """
    kinds = ["said", "misspelled", "quoted", "quoted_misspelled"]
    total = F.lit(model.bias)
    for k, weight in enumerate(model.weights):
        total = total + F.log1p(F.col("counts")[k]) * float(weight)
    return (
        _counted(id_and_text(docs, id_col, text_col), model.terms, model.ordinary)
        .withColumn("score", 1 / (1 + F.exp(-total)))
        .select(
            F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
            *[F.col("counts")[k].alias(kind) for k, kind in enumerate(kinds)],
        )
    )
