"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is the product
of its letters' vectors, each rotated by its place; a text is the sum of its
n-grams. A language's prototype is the sum over its training texts, each scaled
to length one. A text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import id_and_text, slices

UNKNOWN = "und"
NGRAM = 3
#: Letters with their own vector; others share one by code point modulo this.
ALPHABET = 4096
SEED = 7
#: N-gram vectors kept by a worker.
MOST_GRAMS = 40_000
#: How quickly the score rises with the lead in cosine over the next language.
SHARPNESS = 20.0

#: Characters at which half the similarity of a long text is asked for; short texts are far from any profile.
HALF_SIMILAR = 200

_LETTER = np.zeros(0x110000, dtype=np.uint16)


def _letters() -> np.ndarray:
    """Per code point: 0 for anything but a letter, else the number of its lower case."""
    if not _LETTER.any():
        for code in range(len(_LETTER)):
            if (char := chr(code)).isalpha():
                low = char.lower()
                _LETTER[code] = 1 + ord(low[0]) % (ALPHABET - 1)
    return _LETTER


class Encoder:
    """Sums of n-gram vectors for batches of texts."""

    def __init__(self, dimensions: int):
        random = np.random.default_rng(SEED)
        self.letters = random.choice(np.array([-1, 1], dtype=np.int8), size=(ALPHABET, dimensions))
        self.known = np.zeros(0, dtype=np.int64)
        self.vectors = np.zeros((0, dimensions), dtype=np.float32)

    def _bound(self, grams: np.ndarray) -> np.ndarray:
        bound = np.ones((len(grams), self.letters.shape[1]), dtype=np.int8)
        for place in range(NGRAM):
            letter = grams // ALPHABET**place % ALPHABET
            bound *= np.roll(self.letters, place, axis=1)[letter]
        return bound.astype(np.float32)

    def _rows(self, grams: np.ndarray) -> np.ndarray:
        """Vectors of sorted distinct n-grams."""
        new = np.setdiff1d(grams, self.known, assume_unique=True)
        if len(new):
            if len(self.known) + len(new) > MOST_GRAMS:
                self.known, self.vectors, new = self.known[:0], self.vectors[:0], grams
            at = np.searchsorted(self.known, new)
            self.vectors = np.insert(self.vectors, at, self._bound(new), axis=0)
            self.known = np.insert(self.known, at, new)
        return self.vectors[np.searchsorted(self.known, grams)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One vector of length one per text, and whether it has a letter."""
        counted = []
        for text in texts:
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
            letters = np.concatenate(([0], _letters()[codes], [0])).astype(np.int64)
            # One gap between words, however long.
            letters = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
            grams = sum(letters[k : len(letters) - NGRAM + 1 + k] * ALPHABET**k for k in range(NGRAM))
            counted.append(np.unique(grams, return_counts=True) if len(letters) >= NGRAM else (letters[:0], letters[:0]))
        distinct = np.unique(np.concatenate([g for g, _ in counted]))
        counts = np.zeros((len(texts), len(distinct)), dtype=np.float32)
        for row, (grams, n) in enumerate(counted):
            counts[row, np.searchsorted(distinct, grams)] = n
        sums = counts @ self._rows(distinct)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        return sums / np.maximum(length, 1e-9), counts.any(axis=1)


@dataclass(frozen=True)
class Prototypes:
    """Languages and their prototype vectors, scaled to length one."""

    languages: list[str]
    vectors: np.ndarray


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", dimensions: int = 1024) -> Prototypes:
    """Prototypes of every language named in ``docs``, from all its texts.

    Tasks add up their texts' vectors, so each sends one vector per language.
    Rows with NULL text or language teach nothing.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(dimensions), {}
        for batch in slices(batches, 200):
            vectors, _ = encoder.encode(batch.column(1).to_pylist())
            languages = np.array(batch.column(0).to_pylist(), dtype=object)
            for language in set(languages):
                sums[language] = sums.get(language, 0) + vectors[languages == language].sum(axis=0, dtype=np.float64)
        for language, total in sums.items():
            columns = [pa.array([language] * dimensions), pa.array(range(dimensions), pa.int32()), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "total"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    parts = rows.mapInArrow(run, "lang string, place int, total double")
    sums: dict[str, np.ndarray] = {}
    for r in parts.groupBy("lang", "place").agg(F.sum("total").alias("total")).collect():
        sums.setdefault(r["lang"], np.zeros(dimensions))[r["place"]] = r["total"]
    languages = sorted(sums)
    vectors = np.array([sums[x] / max(np.linalg.norm(sums[x]), 1e-9) for x in languages], dtype=np.float32)
    return Prototypes(languages, vectors.reshape(len(languages), dimensions))


def predict(docs: DataFrame, prototypes: Prototypes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id column, lang_pred, score, similarity) of every row.

    ``similarity`` is the cosine with the chosen prototype; ``score`` (0 to 1)
    weighs it against the other languages. A NULL text or one without letters
    gets ``und`` and 0, as does every text if no language was learned; equal
    cosines take the first language by name. Repeated rows and NULL ids are
    kept, other columns ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vectors = shared.value.languages, shared.value.vectors
        encoder = Encoder(vectors.shape[1])
        for batch in slices(batches, 200):
            texts, n = encoder.encode(batch.column(1).to_pylist()), batch.num_rows
            if languages:
                cosines = texts[0] @ vectors.T
                best = cosines.argmax(axis=1)
                top = cosines[np.arange(n), best]
                share = 1 / np.exp(SHARPNESS * (cosines - top[:, None])).sum(axis=1)
                names = [languages[b] if has else UNKNOWN for b, has in zip(best, texts[1])]
                score, top = np.where(texts[1], share, 0.0), np.where(texts[1], top, 0.0)
            else:
                names, score, top = [UNKNOWN] * n, np.zeros(n), np.zeros(n)
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(score.astype(float)), pa.array(top.astype(float))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "similarity"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, similarity double").withColumnRenamed("id", id_col)


def keep_known(docs: DataFrame, prototypes: Prototypes, least_similarity: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with their columns, whose text resembles a learned language.

    Texts without a letter go, and those whose cosine with every prototype is
    under ``least_similarity``. Of a text with n characters, n / (n + 200) of
    that is asked, for a short text is far from the profile of its own language.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(prototypes), docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value.vectors
        encoder = Encoder(vectors.shape[1])
        for batch in slices(batches, 200):
            texts = [t or "" for t in batch.column(at).to_pylist()]
            found, lettered = encoder.encode(texts)
            size = np.array([len(t) for t in texts])
            near = (found @ vectors.T).max(axis=1, initial=-1.0) >= least_similarity * size / (size + HALF_SIMILAR)
            yield batch.filter(pa.array(lettered & near))

    return docs.mapInArrow(run, docs.schema)
