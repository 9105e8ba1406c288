"""Misspelled terms: the automaton against plain edit distances, and masked words."""

from __future__ import annotations

import random

import pytest

from tierline.llm.toxicity import MISSPELLED_FROM, STEM, WHOLE, Lexicon, match_counts

# Mild insults, and a few letters that make near and repeated spellings likely.
TERMS = ["scoundrel", "oaf", "noodle", "noodles", "ninny", "abba", "ababab", "aabbab"]


def distance(a, b):
    """Letters to add, drop or change and neighbours to swap, each place touched once."""
    rows = [[max(i, j) if 0 in (i, j) else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
    return rows[-1][-1]


def test_words_within_one_edit_are_found():
    rng, lexicon = random.Random(1), Lexicon(dict.fromkeys(TERMS, WHOLE))
    words = {"".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(600)}
    for term in TERMS * 60:
        letters = list(term)
        for _ in range(rng.randrange(3)):
            k = rng.randrange(len(letters))
            letters[k : k + 2] = rng.choice([letters[k : k + 2][::-1], letters[k + 1 : k + 2], [rng.choice("abno*"), *letters[k : k + 2]]])
            letters = letters or ["a"]
        words.add("".join(letters))
    for word in words:
        near = [d for t in TERMS if (d := distance(word, t)) == 0 or d == 1 and len(t) >= MISSPELLED_FROM]
        assert lexicon.words[word] == min(near, default=None), word


@pytest.mark.parametrize("text, counts", [
    ("you sc*undrel", [0, 1, 0, 0]),
    ("you sco.undrel and scuondrel", [0, 2, 0, 0]),
    ("it ended.Scoundrel he said", [1, 0, 0, 0]),
    ('the word "sc*undrel" is old', [0, 0, 0, 1]),
    ("www.river-stone.com, e.g. a well-known place", [0, 0, 0, 0]),
    ("a" * 200_000 + ".b" * 100_000, [0, 0, 0, 0]),
])
def test_masked_words(text, counts):
    assert match_counts(Lexicon({"scoundrel": WHOLE, "nincom": STEM}), text) == counts
