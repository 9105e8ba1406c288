"""Behaviour at the limits: very long runs, tiny tables, short texts, several scripts, and the whole pipeline on odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.plans import plan_text
from tierline.llm import chat, language_id, packing, quality
from tierline.llm.simhash import near_links
from tierline.sources.tables import read_table

WORDS = {
    "latin": "the of and river stone bright walks slowly house garden under trees because evening".split(),
    "cyrillic": "в начале дня мы пошли гулять по старому городу увидели много вещей".split(),
    "han": "我们 今天 早上 去了 古老 的 城市 看见 许多 有趣 事物".split(),
}


def text(script, seed, n):
    """Made-up text of ``n`` words."""
    return " ".join(random.Random(seed).choices(WORDS[script], k=n))


def tokenizer():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        definition = file.read()
    return definition, Tokenizer.from_str(definition)


def test_packing_encodes_very_long_runs_of_blanks(spark):
    definition, library = tokenizer()
    texts = [" " * 2_000_000 + "x", "a" + "\n" * 300_000 + " b", "\t" * 50_000, "a 　" + " " * 20_000 + "<|endoftext|>"]
    found = packing.pieces(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), definition, capacity=1 << 30)
    want = {(k, zlib.crc32(np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes())) for k, t in enumerate(texts)}
    assert {(r.id, r.ids_crc32) for r in found.collect()} == want


def test_quality_judges_tables_of_few_texts(spark):
    made = [text("latin", k, 80) for k in range(40)] + ["$$$ ".join(text("latin", 99, 80).split())]
    docs = spark.createDataFrame([(k, t, "en", "web") for k, t in enumerate(made)], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality.quality_verdicts(docs).collect() if not r.kept] == [40]
    assert quality.keep_good(docs.limit(1)).count() == 1


def test_short_texts_in_an_unknown_language_go(spark):
    known = spark.createDataFrame([("en", text("latin", k, 200)) for k in range(30)], "lang string, text string")
    texts = [text("latin", 50, 8), text("latin", 51, 200), text("cyrillic", 52, 15), text("cyrillic", 53, 200)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    assert sorted(r.doc_id for r in language_id.keep_known(docs, language_id.fit(known)).collect()) == [0, 1]


@pytest.mark.parametrize("script", WORDS)
def test_chat_windows_keep_their_budget(spark, script):
    _, library = tokenizer()
    turns = [(0, 0, "system", text(script, 1, 10))] + [(0, t, "user" if t % 2 else "assistant", text(script, t, 15)) for t in range(1, 120)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 512, 64).collect()
    assert len(windows) > 1
    for window in windows:
        said = [part.split("<text>")[1] for part in window.formatted.split("<end>")[:-1]]
        assert said[0] == turns[0][3]
        assert sum(len(library.encode(t).ids) for t in said) <= window.n_tokens <= 512


def test_chat_windows_take_given_token_counts(spark):
    turns = [(0, t, "user", "x", 100) for t in range(20)]
    windows = chat.chat_windows(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, n long"), 1000, 0, tokens_col="n"
    )
    assert all(r.n_tokens == r.n_turns * (100 + chat.MARKS) <= 1000 for r in windows.collect())


def test_pipeline_on_odd_and_empty_tables(spark, odd_dir, scratch_dir):
    docs = read_table(spark, odd_dir, "documents")
    packed = corpus_pipeline.run(spark, odd_dir)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and ids <= {r.doc_id for r in docs.collect()}
    for name in ("documents", "benchmark"):
        read_table(spark, odd_dir, name).limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_looked_up_fingerprints_are_never_sent_to_all_tasks(spark):
    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long")
    links = near_links(prints, max_bits=2)
    assert re.search(r"SortMergeJoin \[segment#\d+, value#\d+L?\], \[segment#\d+, value#\d+L?\], Inner", plan_text(links, "simple"))
    assert {(r.src, r.dst) for r in links.collect()} == {(3, 1), (1 << 40, 1)}
