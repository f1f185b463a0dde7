"""Near-duplicate detection with SimHash fingerprints and anchor points.

Two fingerprints that differ in at most ``bits`` bits differ in at most
``bits // 3`` bits in one of three parts.  Each part is at most 23 bits wide,
and the binary Golay code covers all 23-bit words: every word lies within
three bits of exactly one code word.  These code words are the anchors.  A
fingerprint has its home at its own anchor and is copied to every anchor within
the covering radius plus the part's share of the distance, so that any two
linked fingerprints meet at the home of one of them.  There the whole
fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import map_batches, text_key, text_of, with_columns
from idgraph.operators.components import connected_components
from idgraph.session import materialize
from idgraph.sources.tables import read_table

#: Where each part of a fingerprint starts, and its width.
PARTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
CODE_BITS, RADIUS = 23, 3


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles: each bit is that of most shingle hashes.

    A-Z are lower-cased.  Fewer words than a shingle make one shingle; no word gives 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts[:len(found) - size + 1].tolist(), ends[size - 1:].tolist())], "<u8")
    counts = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
                 for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, *also: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every row; a null text is empty.

    ``also`` names columns to keep.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch[1]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "fingerprint", *also])
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), *also), run,
                       with_columns("doc_id long, fingerprint long", docs, also))


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, as polynomials, by the generator."""
    left = words.copy()
    for bit in range(CODE_BITS - 1, CODE_BITS - 13, -1):
        left ^= np.where(left >> bit & 1, GOLAY << (bit - 11), 0)
    return left


@lru_cache(maxsize=4)
def _near(extra: int) -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome: the error that leads to the home anchor, and all up to ``RADIUS + extra`` bits (-1: none)."""
    errors = np.array([sum(1 << b for b in bits) for n in range(RADIUS + extra + 1)
                       for bits in combinations(range(CODE_BITS), n)])
    syndromes = _syndrome(errors)
    order = np.argsort(syndromes, kind="stable")
    syndromes, errors = syndromes[order], errors[order]
    first = np.searchsorted(syndromes, np.arange(1 << 11))
    rank = np.arange(len(errors)) - first[syndromes]
    table = np.full((1 << 11, rank.max() + 1), -1)
    table[syndromes, rank] = errors
    return errors[first], table


def _anchored(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once for its home and once for every anchor in reach, by part."""
    home, near = _near(bits // len(PARTS))
    for batch in batches:
        prints = batch[0].to_numpy(zero_copy_only=False).view(np.uint64)
        for part, (start, width) in enumerate(PARTS):
            words = (prints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
            syndromes = _syndrome(words)
            row, column = np.nonzero(near[syndromes] >= 0)
            anchors = np.concatenate([words ^ home[syndromes], words[row] ^ near[syndromes[row], column]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part << CODE_BITS | anchors), pa.array(np.concatenate([prints, prints[row]]).view(np.int64)),
                 pa.array(np.arange(len(anchors)) < len(words))], ["anchor", "fingerprint", "home"])


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]``; a label is the smallest member's index."""
    while len(a):
        of_a, of_b = label[a], label[b]
        apart = of_a != of_b
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(label, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while (label != label[label]).any():
            label = label[label]
    return label


def _linked(prints: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links at one anchor, one for each fingerprint but the smallest of its group."""
    members, index = np.unique(prints, return_inverse=True)
    label, homes = np.arange(len(members)), np.unique(index[home])
    step = max(1, (1 << 21) // len(members))
    for at in range(0, len(homes), step):
        mine = homes[at:at + step]
        a, b = np.nonzero(np.bitwise_count(members[mine][:, None] ^ members[None]) <= bits)
        label = _join_labels(label, mine[a], b)
    moved = np.nonzero(label != np.arange(len(members)))[0]
    return members[moved], members[label[moved]]


def _compare(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each cell; they come sorted by cell."""
    def links(cells: list[np.ndarray]) -> pa.RecordBatch:
        cell, prints, home = (np.concatenate(c) for c in zip(*cells))
        cuts = [0, *np.nonzero(np.diff(cell))[0] + 1, len(cell)]
        found = [_linked(prints[a:b], home[a:b], bits) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["src", "dst"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        columns[1] = columns[1].view(np.uint64)
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if last or held and held[-1][0][-1] != columns[0][0]:
            yield links([*held, tuple(c[:last] for c in columns)])
            held = []
        held.append(tuple(c[last:] for c in columns))
    if held:
        yield links(held)


def near_links(prints: DataFrame, bits: int = 4, cell_rows: int = 50_000) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints which chains of near pairs connect.

    ``prints`` has distinct fingerprints in its only column.  An anchor with
    more than ``cell_rows`` rows is compared as a grid of blocks, so that no
    task holds more than about twice as many, whatever lies close together.
    """
    anchored = materialize(map_batches(prints.toDF("fingerprint"), lambda b: _anchored(b, bits),
                                       "anchor long, fingerprint long, home boolean"))
    # One row for each anchor in use: a code has 4096 words, so this never grows further.
    sizes = anchored.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / cell_rows).alias("side"))
    rows = anchored.join(F.broadcast(sizes), "anchor")
    block, every = F.pmod(F.xxhash64("fingerprint"), F.col("side")), F.explode(F.sequence(F.lit(0), F.col("side") - 1))
    homes = rows.where("home").select("anchor", "fingerprint", "home", block.alias("i"), every.alias("j"))
    others = rows.where("NOT home").select("anchor", "fingerprint", "home", every.alias("i"), block.alias("j"))
    cells = (homes.unionByName(others)
             .select(((F.col("anchor") * (1 << 18) + F.col("i")) * (1 << 18) + F.col("j")).alias("cell"),
                     "fingerprint", "home")
             .repartition("cell").sortWithinPartitions("cell"))
    return map_batches(cells, lambda b: _compare(b, bits), "src long, dst long")


def near_groups(docs: DataFrame, words: int, bits: int, *also: str) -> DataFrame:
    """:func:`near_duplicates` with the columns ``also`` and ``component``, a fingerprint that names each group."""
    prints = materialize(fingerprints(docs, words, *also))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = materialize(near_links(classes.select("fingerprint"), bits))
    labels = materialize(connected_components(links, classes.select("fingerprint"), vid="fingerprint")
                         .join(classes, "fingerprint"))
    firsts = materialize(labels.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = materialize(labels.join(firsts, "component").select("fingerprint", "component", "component_id"))
    return prints.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``bits``
    bits; ``component_id`` is the smallest id that links reach, null only
    where all ids are.  Texts without words share fingerprint 0.
    """
    return near_groups(docs, words, bits).select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, with all its columns.

    Documents without an id come last, and differ by their text.  Rows that
    repeat both id and text are one document and stay or go together.
    """
    rows = docs.withColumn("_text_key", text_key())
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_text_key")
    first = (near_groups(rows, words, bits, "_text_key").groupBy("component").agg(F.min(order).alias("first"))
             .select(F.col("first.doc_id").alias("_first_id"), F.col("first._text_key").alias("_first_key")))
    same = (F.col("_text_key") == F.col("_first_key")) & F.col("doc_id").eqNullSafe(F.col("_first_id"))
    return rows.join(first, same, "left_semi").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
