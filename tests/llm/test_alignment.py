"""Token alignment against a plain version, on small made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tierline.llm import alignment

TEXTS = [
    None, "", " ", "a", "Unbelievable tokenization, isn't it?", "  two  blanks \n\n\tand tabs ", "漢字 😀 über niño\u0000",
    "</s> <unk> <|endoftext|> <s>", "taken ▁ for a blank", "a" * 3000, "Unbelievable tokenization", " " * 30000 + "x",
    "Unbelievable tokenization",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as model, open(f"{folder}/byte_bpe_50k.json") as definition:
        return definition.read(), model.read()


def plain(texts, files):
    """Per text: groups of (A ids, B ids) and links, found byte by byte with the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_tokenizer, b_tokenizer = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a_tokenizer.encode_special_tokens = True
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}

    def b_bytes(number):
        piece = b_tokenizer.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if b_tokenizer.is_byte(number) else piece.replace("▁", " ").encode()

    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(k, bytes(byte[c] for c in a_tokenizer.id_to_token(k))) for k in a_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, b_bytes(k)) for k in b_tokenizer.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            yield [], []
            continue
        at_a = [n for n, (_, token) in enumerate(a) for _ in token]
        at_b = [n for n, (_, token) in enumerate(b) for _ in token]
        links = [(a[x][0], b[y][0]) for x, y in sorted(set(zip(at_a, at_b)))]
        groups, start = [], 0
        for stop in range(1, len(whole) + 1):
            if stop == len(whole) or (at_a[stop] != at_a[stop - 1] and at_b[stop] != at_b[stop - 1]):
                groups.append(tuple([tokens[k][0] for k in sorted(set(at[start:stop]))] for tokens, at in ((a, at_a), (b, at_b))))
                start = stop
        yield groups, links


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 5, 0])
def test_alignment_equals_plain_version(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    docs = spark.createDataFrame([(k, t, "r", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, row string, n_a int")
    found = {r.doc_id: r for r in alignment.with_pair_counts(alignment.align(docs, *files)).collect()}
    expected = list(plain(TEXTS, files))
    count = Counter(link for _, links in expected for link in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    for k, (groups, links) in enumerate(expected):
        row = found[k]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.n_best == sum(count[link] == highest[link[1]] for link in links)
        assert row.count_sum == sum(count[link] for link in links)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_pair_counts(alignment.align(docs, *files)).count() == 0
