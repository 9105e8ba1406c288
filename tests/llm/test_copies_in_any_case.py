"""Benchmark copies in any letter case against a plain search, and short license notices."""

from __future__ import annotations

import random

import pytest

from tierline.llm import decontamination, licenses

WORDS = "what is the tallest old tower that stands near harbour of and who built it before winter came".split()
NAMES = ["Alice", "Bergen", "Oslo", "Marta", "McKay"]


def sentence(rng, n):
    """A made-up question with names and numbers in it."""
    words = [rng.choice(NAMES) if rng.random() < 0.25 else str(rng.randrange(99)) if rng.random() < 0.05 else rng.choice(WORDS) for _ in range(n)]
    return " ".join([words[0].capitalize(), *words[1:]]) + "?"


def plain_words(text):
    return "".join(c for c in text.lower() if c.isalnum() or c == " ").split()


def holds(text, item):
    text, item = plain_words(text), plain_words(item)
    return any(text[k : k + len(item)] == item for k in range(len(text)))


def test_whole_copies_are_found_in_any_case_and_nothing_else(spark):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (4, 5, 6, 7, 8, 9, 12, 13, 20, 20, 30)]
    filler = "grey clouds moved slowly over quiet fields while children played with wooden toys".split()
    texts = []
    for item in items:
        for change in (str, str.lower, str.upper, str.title):
            before, after = (" ".join(rng.choices(filler, k=rng.randrange(1, 30))) for _ in range(2))
            texts.append(change(f"{before}{rng.choice(['.', ':', ','])} {item} {after}"))
    texts += [" ".join(rng.choices(filler, k=60)) for _ in range(10)]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}


@pytest.mark.parametrize("notice, name", [
    ("SPDX-License-Identifier: MIT", "MIT"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("SPDX-License-Identifier: CC-BY-SA-4.0", "CC-BY-SA-4.0"),
    ("Licensed under GPLv3", "GPL-3.0"),
    ("licensed under the LGPL v2.1", "LGPL-2.1"),
    ("licensed under the GNU General Public License v3.0", "GPL-3.0"),
    ("available under the Creative Commons Attribution-ShareAlike License 4.0", "CC-BY-SA-4.0"),
    ("Licensed under GPL terms that nobody wrote down", None),
])
def test_short_license_notices(notice, name):
    worded = [(known, licenses.WORD.findall(text.lower())) for known, text in licenses.NOTICES]
    found = [f[0] for f in licenses.found_notices(f"foo bar {notice} baz foo", worded, 0.8)]
    assert found == [name] * (name is not None)
