"""Byte-level BPE by replaying the merges over all words at once.

A text is cut into words by the vocabulary's pattern.  Words that were not
met before are merged together: an index tells for every merge at which
positions of these words its pair stands.  The merges are applied in rank
order, and each one looks only at the neighbours that it touches.  A word that
occurs a million times in a task is merged once.

Each task keeps the index for the words of its own texts.  Words do not
influence one another, so this gives what one index over the corpus would.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import map_batches, text_of
from idgraph.sources.tables import read_table

#: White space as Unicode defines it; the shorthand of the regex library has four control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where the vocabulary's tokenizer cuts a text; no token crosses a cut.
CUTS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                     rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Stands between words and where a symbol was merged away; no token has this id.
GAP = 0xFFFF
#: Characters whose words are merged together.
SLICE = 1_000_000


class Merges:
    """The merges of a rank file: a pair of tokens may merge if their bytes together are a token."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([*(self.ranks[bytes([b])] for b in range(256)), GAP], "<u2")
        self.merged: dict[int, int] = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << 16 | right] = rank
        # Ranks of two single bytes side by side, by byte; the last row and column are for gaps.
        self.byte_pairs = np.full((257, 257), GAP, "<u2")
        for left, right in product(range(256), repeat=2):
            self.byte_pairs[left, right] = self.ranks.get(bytes([left, right]), GAP)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The token ids (little-endian, 32 bits) of each word; words are not empty."""
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths + 1) - lengths
        letters = np.full(int(lengths.sum()) + len(words) + 1, 256)
        inside = np.ones(len(letters), bool)
        inside[0] = inside[starts + lengths] = False
        letters[inside] = np.frombuffer(b"".join(words), np.uint8)

        first = self.byte_pairs[letters[:-1], letters[1:]]
        at = np.flatnonzero(first != GAP)
        at = at[np.argsort(first[at], kind="stable")]
        waiting, begins = np.unique(first[at], return_index=True)
        waiting = waiting.tolist()  # ascending, so already a heap
        places = dict(zip(waiting, (part.tolist() for part in np.split(at, begins[1:]))))

        merged, ids = self.merged.get, self.byte_ids[letters].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while waiting:
            rank = heappop(waiting)
            found = places.pop(rank)
            found.sort()  # of overlapping pairs the left one merges
            for done, at in enumerate(found, 1):
                gone = after[at]
                if merged(ids[at] << 16 | ids[gone]) != rank:
                    continue
                right, left = after[gone], before[at]
                ids[at], ids[gone], after[at], before[right] = rank, GAP, right, at
                earlier = False
                if (new := merged(ids[left] << 16 | rank)) is not None:
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heappush(waiting, new)
                    earlier = new < rank
                if (new := merged(rank << 16 | ids[right])) is not None:
                    if new in places:
                        places[new].append(at)
                    else:
                        places[new] = [at]
                        heappush(waiting, new)
                    earlier |= new < rank
                if earlier:  # a merge of lower rank has become possible and goes first
                    if done < len(found):
                        places[rank] = found[done:]
                        heappush(waiting, rank)
                    break
        final = np.array(ids, "<u4")
        kept = final != GAP
        ends = np.cumsum(kept)[starts + lengths - 1] * 4
        joined = final[kept].tobytes()
        return [joined[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Encoder:
    """Ids of texts; the ids of up to ``limit`` words are kept from one slice to the next."""

    def __init__(self, rank_file: str, limit: int = 400_000):
        self.merges, self.limit, self.known = Merges(rank_file), limit, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known = {}
        known, ranks = self.known, self.merges.ranks
        cut = [CUTS.findall(text) for text in texts]
        new = [(word, word.encode()) for word in set().union(*cut) if word not in known]
        known.update((word, ranks[token].to_bytes(4, "little")) for word, token in new if token in ranks)
        rare = [(word, token) for word, token in new if token not in ranks]
        if rare:
            known.update(zip([word for word, _ in rare], self.merges.replay([token for _, token in rare])))
        return [b"".join(map(known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.merges.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> Encoder:
    """One encoder per process and rank file, kept between tasks."""
    return Encoder(rank_file)


def slices(texts: list[str], size: int) -> Iterator[slice]:
    """Consecutive slices of about ``size`` characters; a longer text is a slice of its own."""
    start = held = 0
    for at, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(start, at)
            start, held = at, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit token ids) of every row; a null text has none.

    Special tokens in a text are ordinary text.  Rows without an id, or with
    a repeated one, are encoded like all others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(rank_file).encode
        for batch in batches:
            texts = batch[1].to_pylist()
            for part in slices(texts, SLICE):
                yield pa.RecordBatch.from_arrays(
                    [batch[0][part], pa.array(encode_texts(texts[part]), pa.binary())], ["doc_id", "ids"])
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return map_batches(source, run, "doc_id long, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the UTF-8 bytes that the ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = encoder(rank_file).decode
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                decoded = pa.array([decode_ids(ids.as_py()) for ids in part[1]], pa.binary())
                yield pa.RecordBatch.from_arrays([part[0], part[1], decoded], ["doc_id", "ids", "decoded"])
    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, decoded binary")


def round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token counts, and digests of the ids and of the text they give back."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode(encode(read_table(spark, data_dir, "documents"), rank_file), rank_file)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
