"""License notices found in texts by patience alignment with known wordings.

Only places around a notice's longer words are aligned: first windows of about
the notice's length, then what is left of wider regions, for notices with many
words put in. An alignment anchors
on words that occur once in the region and once in the notice, keeps the
longest run of anchors in the same order in both, and aligns the gaps between
them in the same way. The share of the notice's words that are aligned is its
coverage. Words that tell licenses apart, such as names, versions and
NonCommercial, must all be there, with no other such word between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.llm.tables import id_and_text, slices

WORD = re.compile(r"[^\W_]+")
#: Letters from which a notice's word marks a region to align.
LONG_WORD = 6

#: Words that tell licenses apart, by what they stand for; numbers of one or two digits do so too.
TELLING = {w: w for w in "mit apache isc bsd mozilla eclipse boost zlib cc cc0 affero".split()} | {
    "lesser": "lesser", "library": "library", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl",
    "nc": "nc", "noncommercial": "nc", "commercial": "nc", "sa": "sa", "sharealike": "sa", "alike": "sa",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd",
}
VERSION = re.compile(r"v?([0-9]{1,2})")

GNU = {
    "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"),
    "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}

#: Usual wordings of notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Released under the ISC License."),
    ("BSD", "Released under the BSD License."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    *((name, f"Licensed under the GNU {kind}General Public License{mark}{version}") for name, (kind, version) in GNU.items()
      for mark in (" version ", " v")),
    *((name, f"Licensed under {name.split('-')[0]}{mark}{version}") for name, (_, version) in GNU.items() for mark in ("v", " v", " ", " version ")),
    *((name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind}General Public License as published by the Free Software Foundation, either version {version}")
      for name, (kind, version) in GNU.items()),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for kind in CREATIVE_COMMONS for version in CC_VERSIONS),
    *((f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {name} {version} {where} License.")
      for kind, name in CREATIVE_COMMONS.items() for version, where in CC_VERSIONS.items()),
    *((f"CC-{kind}-{version}", f"under the Creative Commons {name} {end}")
      for kind, name in CREATIVE_COMMONS.items() for version in CC_VERSIONS for end in (f"License {version}", f"{version} License")),
]
#: Licenses that are told by clauses a short notice doesn't have; only a tag names them.
TAG_ONLY = ["BSD-2-Clause", "BSD-3-Clause"]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES} - {"BSD"}) + TAG_ONLY]


def increasing(values: list[int]) -> list[int]:
    """Places of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for place, value in enumerate(values):
        at = bisect_left(tails, value)
        tails[at:at + 1] = [value]
        ends[at:at + 1] = [place]
        back.append(ends[at - 1] if at else -1)
    chain, place = [], ends[-1] if ends else -1
    while place >= 0:
        chain.append(place)
        place = back[place]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places in ``a`` and ``b`` with equal words, in order in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: k for k, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        both = [(k, place[w]) for k, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        anchors = [both[k] for k in increasing([y for _, y in both])]
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(pairs)


def telling(words: list[str]) -> list[str]:
    """What the words that tell licenses apart stand for, in order; "library" is one only in "GNU Library"."""
    kinds = [TELLING.get(w) or ((version := VERSION.fullmatch(w)) and version[1]) for w in words]
    return [kind for kind, before in zip(kinds, ["", *words]) if kind and (kind != "library" or before == "gnu")]


def notice_places(words: list[str], notice: list[str], least: float) -> Iterator[list[int]]:
    """Places of the aligned words of each copy of ``notice``."""
    size, needed, own, told = len(notice), least * len(notice), set(notice), telling(notice)
    marks: dict[str, list[int]] = {}
    for k, word in enumerate(notice):
        if len(word) >= LONG_WORD:
            marks.setdefault(word, []).append(k)
    free = [True] * len(words)

    def aligned(start: int, end: int) -> list[int]:
        window = [k for k in range(max(0, start), min(end, len(words))) if free[k]]
        if sum(words[k] in own for k in window) < needed:
            return []
        found = [window[k] for k, _ in align([words[k] for k in window], notice)]
        if len(found) < needed or found[-1] - found[0] >= 2 * size or telling(words[found[0] : found[-1] + 1]) != told:
            return []
        free[found[0] : found[-1] + 1] = [False] * (found[-1] + 1 - found[0])
        return found

    marked = [k for k, w in enumerate(words) if w in marks]
    # Starts that most marks agree on come first.
    starts = Counter(k - at for k in marked for at in marks[words[k]])
    for start in sorted(starts, key=lambda s: (-starts[s], s)):
        if found := aligned(start - size // 5, start + size + size // 5):
            yield found
    regions: list[list[int]] = []
    for k in (k for k in marked if free[k]):
        if regions and k - size < regions[-1][2]:
            regions[-1][1:] = k + size, k + 1
        else:
            regions.append([k - size, k + size, k + 1])
    for start, end, _ in regions:
        while found := aligned(start, end):
            yield found


def found_notices(text: str, notices: list[tuple[str, list[str]]], least: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first word, last word) of each notice in ``text``, in order of place."""
    words = WORD.findall(text.lower())
    present, found = set(words), []
    for name, notice in notices:
        if sum(w in present for w in notice) >= least * len(notice):
            found += [(name, len(at) / len(notice), at[0], at[-1]) for at in notice_places(words, notice, least)]
    # Of notices that overlap, the one with more of its own words stays.
    kept: list[tuple[str, float, int, int]] = []
    for one in sorted(found, key=lambda f: (-f[1], f[2] - f[3], f[0])):
        if all(one[3] < k[2] or k[3] < one[2] for k in kept):
            kept.append(one)
    return sorted(kept, key=lambda f: f[2])


def find_licenses(
    docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES, least_coverage: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per license notice in a text: id column, license, coverage, first_word, last_word.

    Words are letters and digits in lower case, counted from 0. A text may hold
    several notices, or the same one at several places; texts without one (NULL
    and empty ones too) give no row. Repeated rows are searched each on their
    own, other columns ignored, and an empty table gives an empty result.
    """
    worded = [(name, WORD.findall(text.lower())) for name, text in notices]
    names = ["id", "license", "coverage", "first_word", "last_word"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(k, *f) for k, text in enumerate(batch.column(1).to_pylist()) for f in found_notices(text, worded, least_coverage)]
            if rows:
                row, license_, coverage, first, last = zip(*rows)
                columns = [batch.column(0).take(pa.array(row)), pa.array(license_), pa.array(coverage), *(pa.array(np.array(x, dtype=np.int64)) for x in (first, last))]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, license string, coverage double, first_word long, last_word long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
