"""Turning texts into the token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Words(dict):
    """Token ids (little-endian 32-bit) by word; words beyond ``limit`` are encoded each time."""

    def __init__(self, encode, prefix: str, limit: int):
        self.encode, self.prefix, self.limit = encode, prefix, limit

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(self.prefix + word), "<u4").tobytes()
        if len(self) < self.limit and len(word) < 64:
            self[word] = ids
        return ids


class Encoder:
    """Ids as the ``tokenizers`` library gives them, without added special tokens.

    The pattern never joins characters across a single blank or line feed, so
    texts with only such gaps are encoded word by word from a bounded store.
    Others are encoded whole, and texts that hold a special token by the
    ``tokenizers`` library itself.
    """

    def __init__(self, folder: str, limit: int = 200_000):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.encode = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.file = os.path.join(folder, "byte_bpe_50k.json")
        with open(self.file, encoding="utf-8") as vocabulary:
            self.special = [t["content"] for t in json.load(vocabulary)["added_tokens"]]
        self.first = _Words(self.encode, "", limit // 4)
        self.later = _Words(self.encode, " ", limit)
        self.feed = np.array(self.encode("\n"), "<u4").tobytes()

    @cached_property
    def whole(self) -> Tokenizer:
        return Tokenizer.from_file(self.file)

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        words = text.split()
        gaps = len(words) - 1
        if gaps < 0 or sum(map(len, words)) + gaps != len(text) or text.count(" ") + text.count("\n") != gaps:
            return np.array(self.encode(text), "<u4")
        out = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            out += [self.feed, self.first[first], *map(self.later.__getitem__, later)]
        return np.frombuffer(b"".join(out[1:]), "<u4")


@lru_cache(maxsize=2)
def encoder(folder: str) -> Encoder:
    """One encoder per process and folder, kept between tasks."""
    return Encoder(folder)
