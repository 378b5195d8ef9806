"""Vocabulary files of byte-level BPE tokenizers, and their pre-tokens."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import regex

#: The public split pattern of these vocabularies: each match is encoded by itself.
#: White space is the Unicode property, which leaves out the separators U+001C to U+001F.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def pre_tokenizer():
    """A function from a text to its pre-tokens."""
    return regex.compile(SPLIT_PATTERN).findall


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a ``.tiktoken`` file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in ``.json`` vocabularies.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """Merges of a ``.json`` vocabulary as sorted arrays, looked up many pairs at a time."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order]
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in printable_bytes().items():
            self.byte_ids[byte] = ids[char]
        #: Strings that the tokenizer always takes as one token of their own.
        self.specials = [t["content"] for t in content.get("added_tokens", [])]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands in the table, and whether it is there at all."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return at, self.pairs[at] == pairs
