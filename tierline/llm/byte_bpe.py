"""Ids of byte-level BPE tokenizers for texts of any length.

For a tokenizer whose ids follow the order of its merges, tiktoken gives the ids
that the tokenizers library gives, but much faster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: The tokenizer's split of texts into words, with possessive runs.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: White space as the split knows it, the blank first.
WHITE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space runs so long that matching them would exhaust the matcher's stack.
LONG_RUN = re.compile(f"[{WHITE}]{{10000,}}")


def byte_ranks(definition: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens as bytes with their ids, and special tokens with theirs, of a byte-level BPE tokenizer.

    Its vocabulary writes printable Latin-1 characters as they are and the other
    bytes, in order, as the characters from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in definition["added_tokens"]}
    vocabulary = definition["model"]["vocab"].items()
    return {bytes(byte[c] for c in token): id_ for token, id_ in vocabulary if token not in special}, special


def parts(text: str) -> Iterator[str]:
    """``text`` cut before the last blank of every very long run that a word follows.

    That blank is split from the others in the whole text too, so the parts' ids
    are those of the text.
    """
    start = 0
    for run in LONG_RUN.finditer(text):
        if run.end() < len(text):
            yield text[start : run.end() - 1]
            start = run.end() - 1
    yield text[start:]


class Encoder:
    """Encodes texts with the ranks that ``byte_ranks`` gives.

    ``special`` names the strings that stand for one token within a text; all
    others are ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        from tiktoken import Encoding

        self.encoding = Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        found = [self.encoding.encode_to_numpy(part, allowed_special="all") for part in parts(text)]
        return found[0] if len(found) == 1 else np.concatenate(found)
