"""The language model against plain counts and its own laws."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tierline.llm import language_model


def made_up_texts(n: int) -> list[str]:
    """Texts made up for the test, in which each noun is followed by its own verb."""
    draw = random.Random(3)
    return [" ".join(f"n{k}oun v{k}erb" for k in draw.choices(range(60), k=20)) for _ in range(n)]


@pytest.fixture()
def few_symbols(monkeypatch):
    monkeypatch.setattr(language_model, "OWN_WORDS", 20)
    monkeypatch.setattr(language_model, "ENDINGS", 1)


def fitted(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    words = language_model.count_words(rows).cache()
    counts = {r.word.encode(): r.n for r in words.collect()}
    return language_model.fit(rows, words, sum(counts.values())), counts


@pytest.mark.parametrize("per_root", [1, 200])
def test_words_after_each_context_add_up_to_one(spark, few_symbols, monkeypatch, per_root):
    monkeypatch.setattr(language_model, "WORDS_PER_ROOT", per_root)
    model, counts = fitted(spark, made_up_texts(200))
    symbols, coder = model.symbols, language_model.Coder(model.symbols)
    for context in [b"\n", *list(symbols.words)[:30]]:
        total = 0.0
        for word, n in counts.items():
            rare = word not in symbols.words
            score = model.log_probabilities(np.array([coder[context], coder[word]]))[0]
            total += 10**score * (n + 1 if rare else 1)
        unseen = [model.log_probabilities(np.array([coder[context], len(symbols.words) + k]))[0] for k in range(len(symbols.endings) + 1)]
        assert total + sum(10**s for s in unseen) == pytest.approx(1, abs=2e-3)


def test_pairs_equal_plain_counts(spark, few_symbols):
    texts = ["a b a", "", "b  a\tB", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    symbols = language_model.symbols_of(language_model.count_words(rows), 10)
    expected, before = Counter(), None
    for text in texts:
        before = "\n"
        for word in [*(text or "").lower().split(), "\n"]:
            expected[symbols.words[word.encode()], symbols.symbol[symbols.words[before.encode()]]] += 1
            before = word
    assert {(r.code, r.context): r.n for r in language_model.count_pairs(rows, symbols).collect()} == expected


def test_words_without_a_symbol_of_their_own_learn_their_context(spark, few_symbols):
    texts = made_up_texts(400)
    model, counts = fitted(spark, texts)
    symbols = model.symbols
    nouns = [k for k in range(60) if symbols.words[f"n{k}oun".encode()] < symbols.own]
    pairs = [(f"n{k}oun".encode(), f"v{k}erb".encode()) for k in nouns]
    learned = [(a, b) for a, b in pairs if symbols.words[b] >= symbols.own]
    assert learned
    for noun, verb in learned:
        after, by_itself = (model.log_probabilities(np.array([symbols.words[w], symbols.words[verb]]))[0] for w in (noun, b"\n"))
        assert after > by_itself + 0.5


def test_number_of_words_with_a_vector_grows_with_the_corpus(spark):
    small = spark.range(20_000).selectExpr("concat('w', id) AS word", "1 + 100000 DIV (id + 1) AS n")
    sizes = [len(language_model.frequent_words(small, 200 * tokens ** (1 / 3))) for tokens in (1_000, 64_000)]
    assert 500 < sizes[0] <= 2001 and 3 * sizes[0] < sizes[1] <= 8001
