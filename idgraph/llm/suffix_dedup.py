"""Removing passages that occur more than once in a corpus, byte for byte.

A position is repeated if the string of ``LENGTH`` bytes that starts there, its
window, also starts anywhere else.  Instead of sorting all suffixes, a sample of
positions is compared.  The sample depends on the text alone: every window
picks the smallest of the hashed strings of ``GRAM`` bytes inside it.  Equal
windows therefore pick equal strings at equal places, and windows in a row
mostly share their pick.  Such a row, a stretch, is compared as a whole:

* a string picked only once in the corpus proves its windows unique;
* stretches that occur more than once are repeated throughout;
* only where different stretches share a picked string, at the edges of
  repeated passages, are single windows compared, each stretch once.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import map_batches, numbered, text_of
from idgraph.session import discard, materialize
from idgraph.sources.tables import read_table

#: Bytes of a window and of the strings that it picks from; windows that are hashed at a time.
LENGTH, GRAM, CHUNK = 400, 200, 1 << 17
PICKS = LENGTH - GRAM + 1
#: Size of the filter for documents whose text is needed again; it never changes.
#: A prime, so that the row keys of different tasks, which start at multiples of 2 ** 33, fall apart.
SLOTS = 1_048_573
#: Odd constants that spread bits.
SPREAD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    out = first * SPREAD[0]
    out ^= out >> np.uint64(29)
    out += second
    out *= SPREAD[1]
    out ^= out >> np.uint64(32)
    return out


def _hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of ``GRAM`` bytes and of the windows that start at each byte."""
    padded = np.concatenate([raw, np.zeros(7, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view("<u8")[:len(raw) - 7, 0]
    by_size = {8: _mix(eight, eight >> np.uint64(7))}
    for size in (8, 16, 32, 64):
        half = by_size[size]
        by_size[2 * size] = _mix(half[:-size], half[size:])
    n = len(raw) - GRAM + 1
    grams = _mix(_mix(by_size[128][:n], by_size[64][128:128 + n]), by_size[8][192:192 + n])
    return grams, _mix(grams[:-GRAM], grams[GRAM:])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Picked string, hash of the whole stretch, first window and further windows, for each stretch of a text."""
    parts = []
    for at in range(0, len(text) - LENGTH + 1, CHUNK):
        grams, windows = _hashes(np.frombuffer(text[at:at + CHUNK + LENGTH - 1], np.uint8))
        places = np.arange(len(grams), dtype=np.uint64)
        bits = np.uint64(20)
        picked = (_smallest(grams >> bits << bits | places, PICKS) & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.concatenate(([0], np.nonzero(np.diff(picked))[0] + 1))
        last = np.concatenate((first[1:] - 1, [len(picked) - 1]))
        gram = grams[picked[first]]
        shape = ((last - first) * LENGTH + picked[first] - first).astype(np.uint64)
        parts.append((gram, _mix(_mix(windows[first], windows[last]), shape), first + at, last - first))
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, int),) * 2


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, parts[0].dtype), *parts]), kind))


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and stretches of every document."""
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            raw = [t.as_py().encode("utf-8", "surrogatepass") for t in batch[1]]
            gram, stretch, first, more = zip(*map(stretches, raw))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(list(map(len, raw)), pa.int64()), pa.array([hashlib.sha256(r).hexdigest() for r in raw]),
                 _lists([g.view(np.int64) for g in gram], pa.int64()), _lists([s.view(np.int64) for s in stretch], pa.int64()),
                 _lists([f.astype(np.int32) for f in first], pa.int32()), _lists([m.astype(np.int16) for m in more], pa.int16())],
                ["doc_id", "n_bytes", "sha256", "gram", "stretch", "first", "more"])


def _with_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted``, which has one row for each ``doc_id``, with the documents' texts.

    A filter of fixed size keeps most other texts out of the shuffle.
    """
    slots = np.zeros(SLOTS, bool)
    slots[[r[0] for r in wanted.select(F.pmod("doc_id", F.lit(SLOTS))).distinct().collect()]] = True

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(slots[batch[0].to_numpy(zero_copy_only=False) % SLOTS]))
    return map_batches(texts.where("doc_id IS NOT NULL"), likely, "doc_id long, text string").join(wanted, "doc_id")


def _edge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of the wanted stretches."""
    for batch in batches:
        for text, wanted in zip(batch[1], batch[2].to_pylist()):
            raw = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
            found = [_hashes(raw[w["first"]:w["first"] + w["more"] + LENGTH])[1] for w in wanted]
            sizes = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)),
                 pa.array(np.repeat([w["stretch"] for w in wanted], sizes), pa.int64()),
                 pa.array(np.concatenate([np.arange(n, dtype=np.int16) for n in sizes]))], ["window", "stretch", "step"])


def repeated_runs(texts: DataFrame, survey: DataFrame) -> DataFrame:
    """``doc_id`` and ``runs`` (``start``, ``stop`` in bytes; they may overlap) of documents with repeated windows.

    The result is written, and what was written on the way to it is deleted.
    """
    picks = survey.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.arrays_zip("gram", "stretch", "first", "more")).alias("p"))
    picks = picks.select("doc_id", "p.*")
    grams = picks.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed"))
    grams = materialize(grams.where("n > 1").select("gram", "mixed"))
    shared = materialize(picks.join(grams, "gram").drop("gram"))
    kinds = materialize(shared.where("mixed").groupBy("stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "more")).alias("one")))

    wanted = kinds.groupBy("one.doc_id").agg(F.collect_list(F.struct("one.first", "one.more", "stretch")).alias("wanted"))
    wanted = materialize(wanted)
    windows = materialize(map_batches(_with_texts(texts, wanted), _edge_windows,
                                      "window long, stretch long, step short"))
    twice = materialize(windows.groupBy("window").count().where("count > 1").select("window"))
    single = kinds.where("n = 1").select("stretch", "one.doc_id", "one.first")
    edges = (windows.join(twice, "window").join(single, "stretch")
             .select("doc_id", (F.col("first") + F.col("step")).alias("start"))
             .withColumn("stop", F.col("start") + LENGTH))
    whole = (shared.join(single.select("stretch"), "stretch", "left_anti")
             .select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("more") + LENGTH).alias("stop")))
    runs = materialize(whole.unionByName(edges).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs")))
    for step in (grams, shared, kinds, wanted, windows, twice):
        discard(step)
    return runs


def _merged(runs: list[dict]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"]) for r in runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def remove_repeats(docs: DataFrame, finish: Callable[[bytes], str] | None = None) -> DataFrame:
    """What is left of every document without the bytes that repeated windows cover.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the removed runs, merged) and
    ``rest``: the remaining text, or what ``finish`` makes of its bytes.  Text
    that a cut leaves with half a character loses that half.  ``rest`` is null
    for documents that lose nothing, whose digest is in ``sha256``.  Matches
    never cross documents, and overlapping ones in one document count.  A null
    text is empty.  Every row is a document, also if its ``doc_id`` is null or repeats.
    """
    finish = finish or (lambda raw: raw.decode("utf-8", "ignore"))
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")))
    # Up to the last join, the key of the row stands for the document.
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    survey = materialize(map_batches(
        texts, _survey, "doc_id long, n_bytes long, sha256 string, gram array<long>, stretch array<long>, "
                        "first array<int>, more array<short>"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_merged(runs) for runs in batch[2].to_pylist()]
            rest = []
            for text, gone in zip(batch[1], spans):
                raw, at = text.as_py().encode("utf-8", "surrogatepass"), [0, *(x for span in gone for x in span), None]
                rest.append(finish(b"".join(raw[a:b] for a, b in zip(at[::2], at[1::2]))))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(rest, pa.string())],
                                             ["doc_id", "spans", "rest"])
    runs = repeated_runs(texts, survey)
    changed = map_batches(_with_texts(texts, runs), cut, "doc_id long, spans array<array<int>>, rest string")
    return (survey.select("doc_id", "n_bytes", "sha256").join(changed, "doc_id", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast("array<array<int>>")))
            .withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row")
            .select("doc_id", "n_bytes", "sha256", "spans", "rest"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 400 bytes or more, and a digest of what is left."""
    left = remove_repeats(read_table(spark, data_dir, "documents"), lambda raw: hashlib.sha256(raw).hexdigest())
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.coalesce("rest", "sha256").alias("kept_sha256"))
