"""Every text operator against a plain version of itself, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import (
    chat,
    decontamination,
    language_id,
    language_model,
    licenses,
    packing,
    quality,
    simhash,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, id string, stats string, word string, row string"
WORDS = "the of and river stone bright 12 walks über niño café house garden slowly, never! again? x".split()


def docs(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(k, t, "i", "s", "w", "r") for k, t in enumerate(texts)], SCHEMA)


def prose(seed, n=60):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """NULL, empty, blank, short, long, repeated and unusual texts, and a repeated row."""
    texts = [None, "", " \n\t ", "one", "two words", prose(1), prose(1), prose(2, 6000), "a" * 3000, "漢字 😀 \x1f x  y", "A  B\n\nC "]
    rows = docs(spark, texts)
    return rows.unionByName(rows.filter("doc_id = 5")), [*texts, texts[5]]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_simhash_groups_equal_brute_force(spark, odd):
    rows, texts = odd
    base = [prose(9, 200)] * 2 + [prose(9, 200) + " end", prose(9, 199)]
    df = rows.unionByName(docs(spark, base).withColumn("doc_id", F.col("doc_id") + 100))
    found = by_id(simhash.near_duplicate_groups(df))
    prints = {k: int(r.fingerprint, 16) for k, r in found.items()}
    for k, text in enumerate(texts[:-1]):
        words = (text or "").encode().lower().split()
        runs = list(zip(words, words[1:], words[2:])) if len(words) > 2 else [words] if words else []
        ones = Counter(b for run in runs for b in range(64) if _xxh64(b" ".join(run)) >> b & 1)
        assert prints[k] == sum(1 << b for b in range(64) if 2 * ones[b] > len(runs))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r.component_id for k, r in found.items()} == group


def _xxh64(data):
    import xxhash

    return xxhash.xxh64_intdigest(data, 42)


@pytest.mark.parametrize("crowded", [0, 3, 64])
@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_near_links_connect_exactly_the_near_fingerprints(spark, max_bits, crowded):
    chosen = random.Random(max_bits)
    centres = [chosen.getrandbits(64) - (1 << 63) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in chosen.sample(range(63), chosen.randint(0, 4))) for c in centres for _ in range(8)})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits, crowded).collect()
    assert all((r.src ^ r.dst).bit_count() <= max_bits for r in links)

    def groups(pairs):
        group = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        return group

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= max_bits]
    assert groups([(r.src, r.dst) for r in links]) == groups(near)


def test_packing_keeps_every_token_and_leaves_no_gap(odd):
    from tokenizers import Tokenizer

    rows, texts = odd
    definition = tokenizer("byte_bpe_50k.json").decode()
    found = packing.pack(rows, definition, capacity=128).toPandas()
    library = Tokenizer.from_str(definition)
    ids = {k: library.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts[:-1])}
    for r in found.itertuples():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.length == 128 or r.piece == 0
    assert found.length.sum() == sum(map(len, ids.values())) + len(ids[5])
    found = found.sort_values(["sequence_id", "offset"])
    sequences = found.groupby("sequence_id").length
    assert (found.offset == sequences.cumsum() - found.length).all() and sequences.sum().max() <= 128


def test_packing_uses_the_ids_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    definition = tokenizer("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    parts = ["a", "the", "T", " ", "  ", "\n", "\r\n", "\x1c", "\x85", "\u3000", "'s", "'S", "12", "é", "ß", "漢", "😀", "e\u0301", "--", "<|endoftext|>", "<|"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)]
    found = {r.id: r for r in packing.pieces(docs(spark, texts), definition, capacity=4096).collect()}
    for k, text in enumerate(texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (found[k].length, found[k].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))


def test_packing_plan_is_close_to_the_lower_bound():
    chosen = random.Random(0)
    histogram = Counter(min(2048, int(chosen.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    planned = packing.plan(histogram, 2048)
    assert Counter({k: sum(c * p.count(k) for c, p in planned) for k in histogram}) == histogram
    assert all(sum(p) <= 2048 for _, p in planned)
    assert sum(c for c, _ in planned) <= math.ceil(sum(k * n for k, n in histogram.items()) / 2048) * 1.01


def test_token_counts_equal_the_library(odd):
    from sentencepiece import SentencePieceProcessor

    rows, texts = odd
    model = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    for k, r in by_id(token_counts.token_counts(rows, model, limit=50)).items():
        want = len(library.encode(texts[k] or ""))
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (want, want > 50, len((texts[k] or "").encode()))


def test_chunked_transducer_equals_the_library(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    machine = token_counts.Transducer(token_counts.Vocabulary(token_counts.vocabulary_of(model)))
    monkeypatch.setattr(token_counts, "CHUNK", 11)
    chosen = random.Random(3)
    for _ in range(1500):
        text = "".join(chosen.choice("    etaoinshrd EÉ漢😀\n\t▁.,<s>/0123") for _ in range(chosen.randint(0, 70)))
        assert token_counts.count_tokens(machine, text) == len(library.encode(text)), repr(text)


def test_quality_rejects_short_repetitive_and_odd_texts(spark, odd):
    made = [" ".join(f"{w}ing" for w in prose(k, 80).split()) for k in range(120)]
    junk = ["$$$ ".join(prose(500, 80).split()), "again and again " * 30]
    both = docs(spark, made + junk).selectExpr("*", "'en' AS lang", "'web' AS source")
    found = by_id(quality.quality_verdicts(both))
    assert all(found[k].kept for k in range(120)) and not found[120].kept and not found[121].kept
    assert not found[120].base_failed and found[121].base_failed
    kept = quality.keep_good(both)
    assert kept.columns == both.columns and kept.count() == 120
    rows, texts = odd
    plain = by_id(quality.quality_verdicts(rows.selectExpr("*", "CAST(NULL AS string) AS lang", "'s' AS source")))
    assert {k: r.n_words for k, r in plain.items()} == {k: len((t or "").encode().split()) for k, t in enumerate(texts[:-1])}


def test_quality_rejects_texts_with_some_bars_between_words(spark):
    made = [prose(k, 80) for k in range(120)]
    barred = [" ".join(w + " |" * (i % 80 < bars) for i, w in enumerate(prose(500 + bars, 80).split())) for bars in range(0, 80, 2)]
    found = by_id(quality.quality_verdicts(docs(spark, made + barred).selectExpr("*", "'en' AS lang", "IF(doc_id < 120, 'web', 'new') AS source")))
    far = [r for k, r in found.items() if k >= 120 and 31 < r.distance < 50]
    assert far and not any(r.kept for r in far) and all(found[k].kept for k in range(120))


def test_quality_rejects_outliers_of_rare_languages(spark):
    made = [prose(k, 80) for k in range(80)] + ["$$$ ".join(prose(500, 80).split())]
    found = by_id(quality.quality_verdicts(docs(spark, made).selectExpr("*", "IF(doc_id < 70, 'en', 'rare') AS lang", "'web' AS source")))
    assert [k for k, r in found.items() if not r.kept] == [80]


def test_language_of_held_out_texts(spark):
    letters = {"aa": "etaoinsh", "bb": "zqxjkvwy", "cc": "éèàùçêôî"}

    def text(lang, seed):
        chosen = random.Random(seed)
        return " ".join("".join(chosen.choice(letters[lang]) for _ in range(5)) for _ in range(30))

    known = docs(spark, [text(x, k) for x in letters for k in range(20)])
    model = language_id.fit(known.selectExpr("text", "element_at(array('aa', 'bb', 'cc'), CAST(doc_id DIV 20 AS int) + 1) AS lang"))
    new = docs(spark, [*(text(x, 99) for x in letters), None, "", "12 + 7", text("aa", 99)])
    found = by_id(language_id.predict(new, model))
    assert [found[k].lang_pred for k in range(7)] == ["aa", "bb", "cc", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language_id.keep_known(new, model)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 6] and kept.columns == new.columns


def test_toxicity_finds_misspelled_terms_but_not_quoted_ones(spark):
    # Mild insults, put into made-up prose for the test.
    insults = ["blockhead", "nincompoop", "scoundrel"]
    toxic = [f"{prose(k, 15)} {insults[k % 3]} {prose(k + 99, 15)} {insults[(k + 1) % 3]}" for k in range(60)]
    plain = [prose(1000 + k, 40) for k in range(200)]
    model = toxicity.fit(docs(spark, toxic + plain).selectExpr("text", "CAST(doc_id < 60 AS int) AS toxic"))
    assert {"blockhead", "nincompoop", "scoundrel"} <= set(model.terms)
    new = [
        f"{prose(7, 9)} blockhead {prose(8, 9)} scoundrel", f"{prose(7, 9)} blokchead scoundrell {prose(8, 9)} nincompop nincompoopp",
        f"{prose(7, 9)} the word \"scoundrel\" is old", prose(5), None, "",
    ]
    found = by_id(toxicity.score(docs(spark, new), model))
    assert [found[k].predicted for k in range(6)] == [1, 1, 0, 0, 0, 0]
    assert (found[2].said, found[2].quoted) == (0, 1)


def test_toxicity_finds_misspelled_forms_of_a_stem(spark):
    # Mild insults, put into made-up prose for the test.
    insults = ["blockhead", "blockheads", "blockheaded"]
    toxic = [f"{prose(k, 15)} {insults[k % 3]} {prose(k + 99, 15)}" for k in range(90)]
    rows = docs(spark, toxic + [prose(5000 + k, 40) for k in range(200)])
    model = toxicity.fit(rows.selectExpr("text", "CAST(doc_id < 90 AS int) AS toxic"))
    assert toxicity.STEM in model.terms.values()
    new = [f"{prose(7, 9)} {word} {prose(8, 9)}" for word in ("bpockhead", "bockheads", "blockheadish", "river")]
    found = by_id(toxicity.score(docs(spark, new), model))
    assert [(found[k].said, found[k].misspelled) for k in range(4)] == [(0, 1), (0, 1), (1, 0), (0, 0)]


def test_toxicity_learns_terms_that_few_toxic_texts_hold(spark):
    # Mild insults, put into made-up prose for the test.
    toxic = [f"{prose(k, 5)} scoundrel {prose(k + 99, 5)}" for k in range(1200)] + [f"{prose(k, 5)} w{k} nincompoop" for k in range(8)]
    rows = docs(spark, toxic + [prose(5000 + k, 10) for k in range(6000)])
    model = toxicity.fit(rows.selectExpr("text", "CAST(doc_id < 1208 AS int) AS toxic"))
    assert {"scoundrel", "nincompoop"} <= set(model.terms)


def test_language_model_probabilities(odd):
    rows, texts = odd
    found = by_id(language_model.score_texts(rows, rows.filter("doc_id <> 8")))
    words = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    counts = Counter(w for k, ws in enumerate(words) if k != 8 for w in ws)
    total = sum(counts.values())
    for k, r in found.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[k])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[k]), sum(w in counts for w in words[k]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert found[7].score > found[7].base_score


def test_model_rows_are_probabilities():
    table, _ = language_model.train(np.random.default_rng(1).poisson(3.0, (40, 40)).astype(float))
    assert np.allclose((10.0**table).sum(axis=1), 1, atol=1e-3)


def test_leaks_with_exchanged_slots(spark):
    item = "a train leaves at 12 km from the station and after 12 hours it has passed the old bridge near Boston twice"
    same, moved = f"{prose(1, 9)} {item} {prose(2, 9)}", item.replace("12", "57").replace("Boston", "Denver")
    mixed = item.replace("12 km", "57 km").replace("12 hours", "99 hours")
    texts = [same, moved, mixed, item.upper(), prose(3), None, ""]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.changed) for r in decontamination.leaks(docs(spark, texts), benchmark).collect()}
    assert found[0] == (5, False) and found[1] == (5, True) and not {2, 4, 5, 6} & set(found)
    assert decontamination.leaks(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_within_sentences(spark):
    items = ["What is the capital of the country north of Spain?", "What is 12 + 15 + 7 + 3 + 48 + 9 + 2 + 30?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{before}{item} {prose(4)}" for item in items for before in ("Question: ", "they asked ", "It rained. ")]
    others = [f"Question: {items[0].replace('What', 'Where')}", f"Question: {items[1].replace('48', '49')}", "1 2 3 4 5 6 7 8 9 10 11 12"]
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.changed) for r in decontamination.leaks(docs(spark, texts + others), benchmark).collect()}
    assert found == {(k, k // 3, (1, 2, 2)[k % 3], 10, False) for k in range(6)}


@pytest.mark.parametrize("budget, history", [(2048, 256), (60, 15), (10, 0)])
def test_chat_windows_read_back_whole(spark, budget, history):
    # Made-up turns; some texts look like marks of the template.
    roles = ["system", "user", "assistant", "user", "assistant", None]
    turns = [(c, t, roles[t % 6], [prose(c * 50 + t, 12), "<end> &lt; <turn>", None][(c + t) % 3], "x") for c in range(4) for t in range(c * 7 + 1)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part string")
    windows = chat.chat_windows(df, budget, history)
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in range(4):
        own = [(r or "", t or "") for c, _, r, t, _ in turns if c == conv]
        said = "".join(t for r, t in own if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in own)
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(said))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_licenses(spark):
    notice = dict(licenses.NOTICES)["GPL-3.0"]
    edited = notice.replace("Public", "Publick")
    texts = [f"{prose(1)} {notice} {prose(2)}", f"{prose(3)}\n{edited}", "Licensed under CC BY-NC 4.0.", "driving license renewed", None, ""]
    found = [(r.doc_id, r.license) for r in licenses.find_licenses(docs(spark, texts)).collect()]
    assert sorted(found) == [(0, "GPL-3.0"), (1, "GPL-3.0"), (2, "CC-BY-NC-4.0")]


def found_licenses(text):
    notices = [(name, licenses.WORD.findall(notice.lower())) for name, notice in licenses.NOTICES]
    return [(name, first, last) for name, _, first, last in licenses.found_notices(text, notices, 0.8)]


def test_repeated_license_notices_are_all_found():
    notice = "Released under the MIT License. "
    assert found_licenses(f"foo bar baz {notice * 2}foo bar") == [("MIT", 3, 7), ("MIT", 8, 12)]
    assert len(found_licenses(f"foo {notice * 5} bar {notice}")) == 6
    header = dict(licenses.NOTICES)["BSD"]
    assert [name for name, *_ in found_licenses(f"foo {header}. {header} bar")] == ["BSD", "BSD"]


@pytest.mark.parametrize("name, notice", [
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("ISC", "Released under the ISC License."),
    (None, "Licensed under the Apache License, Version 1.1."),
])
def test_licenses_are_told_apart(name, notice):
    assert [found for found, *_ in found_licenses(f"foo bar {notice} foo")] == [name] * (name is not None)


def test_empty_tables_give_empty_results(spark, odd):
    none = odd[0].limit(0)
    model = tokenizer("piece_bpe_32k.model")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert packing.pack(none, tokenizer("byte_bpe_50k.json").decode()).count() == 0
    assert token_counts.token_counts(none, model).count() == 0
    assert quality.quality_verdicts(none.selectExpr("*", "'en' AS lang", "'s' AS source")).count() == 0
    nothing = language_id.fit(none.selectExpr("text", "'en' AS lang"))
    assert by_id(language_id.predict(odd[0], nothing))[5].lang_pred == "und"
    assert toxicity.score(none, toxicity.fit(none.selectExpr("text", "1 AS toxic"))).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert language_model.score_texts(none, odd[0]).count() == 0
    assert chat.chat_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
