"""Which tokens of two tokenizers stand for each other, over a whole corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte,
the text is cut into groups.  Most groups hold one token of each, so the ends
of the two are compared in runs along the current shift between the two token
numbers, and the runs double as long as all ends agree.  Where they disagree,
the ends are walked one by one to the next common one, and the shift is new.

How many documents link two token ids is counted over the corpus.  A block of
documents shares one list of its links with how many of its documents hold
each, so that the counts are gathered and handed back per block and link, not
per document and link.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.merge_replay import slices
from idgraph.llm.rows import map_batches, share_package, text_of
from idgraph.llm.tokens import encoder
from idgraph.session import materialize
from idgraph.sources.tables import read_table

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "block long, links binary, repeats binary, block_links binary, block_docs binary")
#: Characters of the documents of one block; a longer document is a block of its own.
BLOCK = 2_000_000


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """The groups that do not hold one token of each side: first and next token in ``a`` and in ``b``.

    ``a`` and ``b`` are ascending token ends with the same last one.  All
    tokens between these groups pair off one to one.
    """
    i, j, last = 0, 0, len(a)
    irregular = []
    while True:
        run = 4
        while a[i:i + run] == b[j:j + run]:
            i, j, run = i + run, j + run, 2 * run
            if i >= last:
                return irregular
        while run > 1:
            run //= 2
            if a[i:i + run] == b[j:j + run]:
                i, j = i + run, j + run
        first_a, first_b, end_a, end_b = i, j, a[i], b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        i, j = i + 1, j + 1
        irregular.append((first_a, i, first_b, j))
        if i == last:
            return irregular


def group_starts(tokens_a: int, irregular: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of every group on both sides, and the token after the last group."""
    first_a, next_a, first_b, next_b = irregular.T
    starts = np.ones(tokens_a + 1, bool)
    later = next_a - first_a - 1
    starts[np.repeat(first_a + 1 - np.cumsum(later) + later, later) + np.arange(later.sum())] = False
    starts_a = np.flatnonzero(starts)
    shifts = np.concatenate([[0], next_b - next_a])
    return starts_a, starts_a + shifts[np.searchsorted(next_a, starts_a, side="right")]


class Aligner:
    """Token ids, their bytes' lengths and their written forms for both vocabularies."""

    def __init__(self, folder: str):
        self.a = encoder(folder)
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.lengths_a = np.array([len(token) for token in self.a.tokens])
        self.lengths_b = np.array([len(token) for token in self.tokens_b])
        sizes = len(self.a.tokens), len(self.tokens_b)
        # A token is followed by "," or by what ends its side of the group.
        self.written = [f"{i}{end}" for size, ends in zip(sizes, (",|", ",;")) for end in ends for i in range(size)]
        self.forms = np.cumsum([0, sizes[0], sizes[0], sizes[1]])

    @cached_property
    def tokens_b(self) -> list[bytes]:
        pieces = ((self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.vocab_size()))
        return [bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode() for piece, byte in pieces]

    def tokens(self, text: str, ids_b: list[int]) -> tuple[list[int], list[int]]:
        """Ids of both sides, or none if the text is empty or a side does not give back its bytes."""
        whole = b" " + text.encode()
        if not text or b"".join(map(self.tokens_b.__getitem__, ids_b)) != whole:
            return [], []
        ids_a = self.a.encode(f" {text}")
        return (ids_a, ids_b) if int(self.lengths_a[ids_a].sum()) == len(whole) else ([], [])

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Columns with one row per text, and the block's links with their document counts."""
        pairs = [self.tokens(text, ids_b) for text, ids_b in zip(texts, self.b.encode(texts, num_threads=1))]
        n_a, n_b = (np.array([len(pair[side]) for pair in pairs]) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(pair[side] for pair in pairs), np.int64, int(n.sum()))
                for side, n in enumerate((n_a, n_b)))
        # The texts stand one after another: each text's end is a common end.
        irregular = common_ends(np.cumsum(self.lengths_a[a]).tolist(), np.cumsum(self.lengths_b[b]).tolist())
        starts_a, starts_b = group_starts(len(a), np.array(irregular, np.int64).reshape(-1, 4))
        size_a, size_b = np.diff(starts_a), np.diff(starts_b)

        texts_a, texts_b = np.concatenate([[0], np.cumsum(n_a)]), np.concatenate([[0], np.cumsum(n_b)])
        groups = np.searchsorted(starts_a, texts_a)
        links = size_a * size_b
        until = np.concatenate([[0], np.cumsum(links)])

        group = np.repeat(np.arange(len(links)), links)
        within = np.arange(len(group)) - until[group]
        ids = a[starts_a[group] + within // size_b[group]] << 16 | b[starts_b[group] + within % size_b[group]]
        block, number = np.unique(ids, return_inverse=True)
        text_of_link = np.repeat(np.arange(len(texts)), np.diff(until[groups]))
        held, repeats = np.unique(text_of_link * max(len(block), 1) + number, return_counts=True)
        bounds = np.searchsorted(held, np.arange(len(texts) + 1) * max(len(block), 1))
        held = (held % max(len(block), 1)).astype("<u4")
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups), "n_links": np.diff(until[groups]),
                "groups": self.describe(a, b, starts_a, starts_b, texts_a + texts_b),
                "links": [held[x:y].tobytes() for x, y in zip(bounds, bounds[1:])],
                "repeats": [repeats[x:y].astype("<u4").tobytes() for x, y in zip(bounds, bounds[1:])],
                "block_links": block, "block_docs": np.bincount(held, minlength=len(block))}

    def describe(self, a, b, starts_a, starts_b, bounds) -> list[str]:
        """``a1,a2|b1;a3|b2,b3``: the ids of each text's groups."""
        form = np.empty(len(a) + len(b), np.int64)
        group_a = np.repeat(np.arange(len(starts_a) - 1), np.diff(starts_a))
        group_b = np.repeat(np.arange(len(starts_b) - 1), np.diff(starts_b))
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[starts_a[1:] - 1] = last_b[starts_b[1:] - 1] = 1
        form[np.arange(len(a)) + starts_b[group_a]] = a + self.forms[last_a]
        form[np.arange(len(b)) + starts_a[group_b + 1]] = b + self.forms[2 + last_b]
        written = list(map(self.written.__getitem__, form.tolist()))
        return ["".join(written[x:y])[:-1] for x, y in zip(bounds.tolist(), bounds[1:].tolist())]


@lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    """One aligner per process, kept between tasks."""
    return Aligner(folder)


def align(docs: DataFrame, tokenizer_dir: str, digest: bool = False) -> DataFrame:
    """Align every text; one row per row of ``docs``, written.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    linked token pairs; ``groups`` holds the ids (with ``digest``, their
    SHA-256 in hex).  All are zero or empty for texts that are null or empty or
    that a tokenizer does not give back byte by byte.  The other columns are for
    :func:`weigh_links`: the links of a document point into the list of its
    block, which the block's first row carries.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block = aligner(tokenizer_dir), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch[1].to_pylist()
            for part in slices(texts, BLOCK):
                found = both.align(texts[part])
                rest = [None] * (len(found["n_a"]) - 1)
                groups = found["groups"]
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                columns = [batch[0][part], *(found[c] for c in ("n_a", "n_b", "n_groups", "n_links")), groups,
                           [block] * len(groups), found["links"], found["repeats"],
                           [found["block_links"].astype("<i8").tobytes(), *rest],
                           [found["block_docs"].astype("<i8").tobytes(), *rest]]
                types = [pa.int64()] * 5 + [pa.string(), pa.int64()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 [field.split()[0] for field in ALIGNED.split(", ")])
                block += 1
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return materialize(map_batches(source, run, ALIGNED))


def link_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``block``, ``place``, ``link``) and (``link``, ``n_docs``, ``best``), both written.

    ``n_docs`` is the number of documents that hold the link, ``best`` whether
    no other link of its first id has more.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, links, docs in zip(*(column.to_pylist() for column in batch)):
                links = np.frombuffer(links, "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(links), block)), pa.array(np.arange(len(links), dtype="i4")),
                     pa.array(links), pa.array(np.frombuffer(docs, "<i8"))], ["block", "place", "link", "docs"])
    lists = aligned.where(F.col("block_links").isNotNull()).select("block", "block_links", "block_docs")
    listed = materialize(map_batches(lists, run, "block long, place int, link long, docs long"))
    counts = materialize(listed.groupBy("link").agg(F.sum("docs").alias("n_docs")))
    first = F.shiftright("link", 16).alias("first")
    best = counts.groupBy(first).agg(F.max("n_docs").alias("most"))
    weighed = materialize(counts.withColumn("first", F.shiftright("link", 16)).join(best, "first")
                          .select("link", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")))
    return listed, weighed


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, the links that are the best of their first id, and ``count_sum`` over all links."""
    listed, weighed = link_counts(aligned)
    plain = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    share_package(aligned.sparkSession)

    def run(docs: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        n_docs, best = np.zeros(len(links), "i8"), np.zeros(len(links), "i8")
        n_docs[links["place"]], best[links["place"]] = links["n_docs"], links["best"]
        held = [np.frombuffer(x, "<u4") for x in docs["links"]]
        repeats = [np.frombuffer(x, "<u4").astype("i8") for x in docs["repeats"]]
        return docs[plain].assign(n_best=[int(r @ best[h]) for h, r in zip(held, repeats)],
                                  count_sum=[int(r @ n_docs[h]) for h, r in zip(held, repeats)])
    by_block = listed.join(weighed, "link").select("block", "place", "n_docs", "best").groupBy("block")
    return (aligned.select(*plain, "block", "links", "repeats").groupBy("block").cogroup(by_block)
            .applyInPandas(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                "n_best long, count_sum long"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, weighed by how common each link is."""
    aligned = align(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"], digest=True)
    return weigh_links(aligned).withColumnRenamed("groups", "groups_sha256")
