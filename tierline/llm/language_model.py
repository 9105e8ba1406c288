"""Word probabilities from a log-bilinear model trained with noise contrast.

The model predicts a word from the word before it, in two steps: first the
word's symbol, then the word among those that share the symbol. The most
frequent words have a symbol each; the others share one with the words of the
same ending. In both steps the score of a pair is the product of the context's
vector and the target's vector. Matrix products give the scores of all targets
after all contexts, which are normalised once and looked up for every token.

The number of words with a vector grows with the corpus. The second step's loss
is a sum over words once the contexts' vectors are known, so Spark's tasks learn
the words' vectors independently of each other, from the counts of all pairs in
the training corpus. Words too rare for a vector keep their share by count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import slices, utf8, written

#: Ends every text; no word can hold a line break.
END = "\n"
#: Distinct words that a task counts before it passes them on.
MOST_COUNTED = 400_000
#: Distinct pairs that a task counts before it passes them on.
MOST_PAIRS = 2_000_000
#: Words that have a symbol of their own, and endings that have one.
OWN_WORDS, ENDINGS = 640, 383
ENDING = 2
#: Words with a vector, for each unit of the cube root of the corpus's tokens: a corpus of a thousand
#: times the size has ten times the words, so that their table can still be sent to every task.
WORDS_PER_ROOT = 200
VECTOR, NOISE, STEPS, BATCH, RATE = 48, 10, 40, 128, 0.03
#: Steps and rate for the vectors of words within their symbol, and the weight that draws them to zero.
WORD_STEPS, WORD_RATE, WORD_DECAY = 20, 0.1, 1.0


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts: A-Z lower-cased, words between white space, one end per text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in utf8(batch.column(0)):
                counts.update(text.lower().split())
            counts[END.encode()] += batch.num_rows
            if len(counts) > MOST_COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Symbols:
    """Numbers of the frequent words and of the endings, and the counts behind them.

    A word's code is its place in ``words`` or, for any other word,
    ``len(words)`` plus its ending's place. The first ``own`` words have a
    symbol of their own. Arrays are indexed by code;
    ``within`` is the log10 share by count of a word in its symbol.
    """

    words: dict[bytes, int]
    own: int
    endings: dict[str, int]
    symbol: np.ndarray
    log_count: np.ndarray
    within: np.ndarray

    @property
    def size(self) -> int:
        return int(self.symbol.max()) + 1


class Coder(dict):
    """Codes of words; words that are not frequent are also kept in ``rare``."""

    def __init__(self, symbols: Symbols):
        super().__init__(symbols.words)
        self.endings, self.first, self.rare = symbols.endings, len(symbols.words), []

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        self.rare.append(text)
        return self.first + self.endings.get(text[-ENDING:], len(self.endings))


def frequent_words(vocabulary: DataFrame, most: float) -> list[tuple[bytes, int]]:
    """The end and the words above the lowest count that at most ``most`` words reach, by falling count."""
    level = F.floor(F.log2("n") * 16)
    left, lowest = most, None
    for row in vocabulary.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["level"]
    reached = F.lit(False) if lowest is None else level >= lowest
    rows = vocabulary.filter(reached | (F.col("word") == END)).toArrow()
    found = zip(utf8(rows["word"].combine_chunks()), rows["n"].to_pylist())
    return sorted(found, key=lambda r: (r[0] != END.encode(), -r[1], r[0]))


def symbols_of(vocabulary: DataFrame, tokens: int) -> Symbols:
    """Symbols from the counts of all words; only the frequent words and endings reach the driver."""
    top = frequent_words(vocabulary, WORDS_PER_ROOT * tokens ** (1 / 3))
    if not top:
        raise ValueError("the training corpus is empty")
    n_own = min(OWN_WORDS, len(top))
    last, least = top[n_own - 1][0].decode(), top[n_own - 1][1]
    others = vocabulary.filter(F.col("word") != END)
    later = (F.col("n") < least) | ((F.col("n") == least) & (F.col("word") > last))
    rest = others.filter(later) if n_own > 1 else others
    ends = rest.groupBy(F.expr(f"right(word, {ENDING})").alias("ending")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")
    )
    total = rest.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    named = ends.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    mass = [r["n"] + r["words"] + 1 for r in named]
    mass.append(total[0] + total[1] + 1 - sum(m - 1 for m in mass))
    endings = {r["ending"]: k for k, r in enumerate(named)}
    of_ending = [endings.get(word.decode()[-ENDING:], len(endings)) for word, _ in top[n_own:]]
    log_count = np.log10([n + 1.0 for _, n in top])
    log_mass = np.log10(np.array(mass, dtype=float))
    return Symbols(
        {word: k for k, (word, _) in enumerate(top)},
        n_own,
        endings,
        np.concatenate([np.arange(n_own), n_own + np.array(of_ending, dtype=int), n_own + np.arange(len(mass))]).astype(np.int32),
        np.concatenate([log_count, np.zeros(len(mass))]),
        np.concatenate([np.zeros(n_own), log_count[n_own:] - log_mass[of_ending], -log_mass]),
    )


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key and the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def count_pairs(docs: DataFrame, symbols: Symbols, text_col: str = "text") -> DataFrame:
    """(code, context, n): how often each word follows each symbol, over all texts.

    Words without a vector are counted together with the others of their ending.
    """
    shared, size = docs.sparkSession.sparkContext.broadcast(symbols), symbols.size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, symbol = Coder(shared.value), shared.value.symbol
        end, held, n_held = coder[END.encode()], [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            keys, counts = _summed(*map(np.concatenate, zip(*held)))
            for k in range(0, len(keys), 100_000):
                code, context = np.divmod(keys[k : k + 100_000], size)
                columns = [code.astype(np.int32), context.astype(np.int32), counts[k : k + 100_000]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["code", "context", "n"])

        for batch in slices(batches):
            codes = [end]
            for text in utf8(batch.column(0)):
                codes.extend(map(coder.__getitem__, text.lower().split()))
                codes.append(end)
            coder.rare.clear()
            found = np.array(codes)
            held.append(_summed(found[1:] * size + symbol[found[:-1]], np.ones(len(found) - 1, dtype=np.int64)))
            n_held += len(held[-1][0])
            if n_held > MOST_PAIRS:
                yield from counted()
                held, n_held = [], 0
        if held:
            yield from counted()

    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = rows.mapInArrow(run, "code int, context int, n long")
    return written(counted.groupBy("code", "context").agg(F.sum("n").alias("n")), "word-pairs")


def symbol_pairs(pairs: DataFrame, symbols: Symbols) -> np.ndarray:
    """How often each symbol (column) follows each other one (row); the number of symbols bounds the table."""
    spark, size = pairs.sparkSession, symbols.size
    of_code = pa.table({"code": np.arange(len(symbols.symbol), dtype=np.int32), "symbol": symbols.symbol})
    table = (
        pairs.join(F.broadcast(spark.createDataFrame(of_code)), "code")
        .groupBy("context", "symbol").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((size, size))
    counts[table["context"].to_numpy(), table["symbol"].to_numpy()] = table["n"].to_numpy()
    return counts


def train(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each symbol (column) after each symbol (row), and the contexts' vectors.

    Each pair of the corpus is told apart from ``NOISE`` pairs with a target
    drawn by frequency; the expectation over the noise is taken exactly. Steps
    are Adam's, over batches of context symbols.
    """
    random, size = np.random.default_rng(0), len(pairs)
    noise = ((pairs.sum(axis=0) + 1) / (pairs.sum() + size)).astype(np.float32)
    seen = pairs.sum(axis=1, keepdims=True)
    # Rare contexts weigh more than their share, or their vectors would hardly move.
    share = (pairs / np.maximum(seen, 1) * np.sqrt(seen)).astype(np.float32)
    weight = np.sqrt(seen).astype(np.float32)
    scale = size / BATCH / max(weight.sum(), 1.0)
    parts = [random.normal(0, 0.1, (size, VECTOR)), random.normal(0, 0.1, (size, VECTOR)), np.log(noise)]
    context, target, bias = parts = [p.astype(np.float32) for p in parts]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    shift, step = np.log(NOISE * noise), 0
    for epoch in range(STEPS):
        order = random.permutation(size)
        for start in range(0, size, BATCH):
            rows, step = order[start : start + BATCH], step + 1
            real = 1 / (1 + np.exp(-np.clip(context[rows] @ target.T + bias - shift, -30, 30)))
            error = (real * (NOISE * noise * weight[rows]) - (1 - real) * share[rows]) * scale
            gradients = [np.zeros_like(context), error.T @ context[rows], error.sum(axis=0)]
            gradients[0][rows] = error @ target
            for p, g, m, s in zip(parts, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= RATE * (1 - epoch / STEPS) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    scores = context @ target.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    table = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)
    return table.astype(np.float32), context


def train_words(seen: np.ndarray, noise: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Vectors of words (rows), whose products with the contexts' vectors correct their shares by count.

    ``seen`` counts each word after each context, ``noise`` the draws by share
    from the words of its symbol. Telling the two apart is a logistic regression
    for each word; a word with few occurrences stays near its share by count.
    """
    vectors = np.zeros((len(seen), context.shape[1]), dtype=np.float32)
    mean, square, both = np.zeros_like(vectors), np.zeros_like(vectors), seen + noise
    for step in range(1, WORD_STEPS + 1):
        real = 1 / (1 + NOISE * np.exp(-np.clip(vectors @ context.T, -30, 30)))
        gradient = (real * both - seen) @ context + WORD_DECAY * vectors
        mean += 0.1 * (gradient - mean)
        square += 0.05 * (gradient * gradient - square)
        rate = WORD_RATE * (1 - (step - 1) / WORD_STEPS)
        vectors -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.95**step)) + 1e-8)
    return vectors


def word_vectors(pairs: DataFrame, symbols: Symbols, after: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The vector of every frequent word that shares its symbol, learned in Spark's tasks; zeros for other codes."""
    shared = pairs.sparkSession.sparkContext.broadcast((symbols.symbol, symbols.within, after, context))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, within, after, context = shared.value
        for batch in slices(batches, 512):
            code, lists = batch.column(0).to_numpy(), batch.column(1)
            row, (at, n) = np.repeat(np.arange(len(code)), lists.value_lengths()), lists.flatten().flatten()
            seen = np.zeros((len(code), len(context)), dtype=np.float32)
            seen[row, at.to_numpy()] = n.to_numpy()
            noise = after[:, symbol[code]].T * (NOISE * 10 ** within[code])[:, None]
            vectors = train_words(seen, noise.astype(np.float32), context).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary())], ["code", "vector"])

    words = pairs.filter(F.col("code").between(symbols.own, len(symbols.words) - 1))
    lists = words.groupBy("code").agg(F.collect_list(F.struct("context", "n")).alias("seen"))
    found = lists.mapInArrow(run, "code int, vector binary").toArrow()
    vectors = np.zeros((len(symbols.symbol), context.shape[1]), dtype=np.float16)
    if found.num_rows:
        vectors[found["code"].to_numpy()] = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float16).reshape(found.num_rows, -1)
    return vectors


def totals_within(symbols: Symbols, vectors: np.ndarray, context: np.ndarray) -> np.ndarray:
    """What the corrected shares of each symbol's words (column) add up to after each context (row)."""
    known = len(symbols.words)
    share = 10 ** symbols.within[:known]
    rest = 1 - np.bincount(symbols.symbol[:known], share, minlength=symbols.size)
    totals = np.tile(np.maximum(rest, 0), (len(context), 1))
    order = np.argsort(symbols.symbol[:known], kind="stable")
    for k in range(0, known, 4096):
        part = order[k : k + 4096]
        of = symbols.symbol[part]
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        totals[:, of[starts]] += np.add.reduceat(np.exp(context @ vectors[part].astype(np.float32).T) * share[part], starts, axis=1)
    return totals


@dataclass
class Model:
    """Log10 probabilities of symbols after symbols, already divided by the totals within, and vectors."""

    symbols: Symbols
    table: np.ndarray
    vectors: np.ndarray
    context: np.ndarray

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of each code but the first, after the one before it; a rare word's log10 count is still to be added."""
        before, code = self.symbols.symbol[codes[:-1]], codes[1:]
        scores = self.table[before, self.symbols.symbol[code]] + self.symbols.within[code]
        learned = np.flatnonzero((code >= self.symbols.own) & (code < len(self.symbols.words)))
        vectors = self.vectors[code[learned]].astype(np.float32)
        scores[learned] += np.einsum("ij,ij->i", vectors, self.context[before[learned]]) / np.log(10)
        return scores


def fit(training: DataFrame, vocabulary: DataFrame, tokens: int, text_col: str = "text") -> Model:
    """The model of all texts of ``training``, whose words ``vocabulary`` counts."""
    symbols = symbols_of(vocabulary, tokens)
    pairs = count_pairs(training, symbols, text_col)
    after = symbol_pairs(pairs, symbols)
    table, context = train(after)
    context = np.hstack([context, np.ones((len(context), 1), dtype=np.float32)])
    vectors = word_vectors(pairs, symbols, after, context)
    totals = totals_within(symbols, vectors, context)
    # A symbol whose words are all unseen in training has a total of zero only by rounding.
    return Model(symbols, (table - np.log10(np.maximum(totals, 1e-12))).astype(np.float32), vectors, context)


def score_texts(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` under a model of the texts of ``training``.

    Returns the id column, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one word frequencies) and score
    (the model). A NULL text counts as empty: its one token is the end. Repeated
    rows and NULL ids are kept, other columns ignored; an empty ``docs`` gives
    an empty result, an empty ``training`` is an error.
    """
    vocabulary = written(count_words(training, text_col), "word-counts")
    tokens, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    shared = docs.sparkSession.sparkContext.broadcast(fit(training, vocabulary, tokens, text_col))
    names = ["row", "id", "n_tokens", "n_known", "base", "score", "rare"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 40
        symbols = model.symbols
        coder, known = Coder(symbols), len(symbols.words)
        end = coder[END.encode()]
        for batch in slices(batches):
            codes, ends, rare = [end], [0], [0]
            for text in utf8(batch.column(1)):
                codes.extend(map(coder.__getitem__, text.lower().split()))
                codes.append(end)
                ends.append(len(codes) - 1)
                rare.append(len(coder.rare))
            codes, at = np.array(codes), np.array(ends)
            code, scores = codes[1:], model.log_probabilities(codes)
            sums = [np.add.reduceat(x, at[:-1]) for x in ((code < known).astype(np.int64), symbols.log_count[code], scores)]
            words = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(coder.rare, pa.string()))
            coder.rare.clear()
            numbers = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([numbers, batch.column(0), pa.array(np.diff(at)), *map(pa.array, sums), words], names)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, n_tokens long, n_known long, base double, score double, rare array<string>"
    scored = written(rows.mapInArrow(run, schema), "word-scores")
    # Frequent words are done; the others take their counts from the vocabulary.
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
