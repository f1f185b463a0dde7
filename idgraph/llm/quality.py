"""A quality classifier on document statistics.

Random Fourier features turn a document's statistics into inputs of a linear
model that approximates a Gaussian kernel machine.  Every task adds up the
normal equations of its labelled documents, the sums are combined in a tree,
and one small ridge system gives the weights.  Scores of documents left out of
the fit then calibrate it by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import map_batches, share_package, text_key, text_of, with_columns
from idgraph.session import materialize
from idgraph.sources.tables import read_table

#: Byte classes whose shares are statistics: upper case, lower case, digits, marks that end or join clauses,
#: other ASCII marks, line feeds, bytes of other letters.
CLASSES = [range(65, 91), range(97, 123), range(48, 58), b".,;:'\"?-()",
           [b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:'\"?-()"], [10], range(128, 256)]
#: Documents with these remainders of the id's checksum by five are never learnt from.
FOLDS, HELD_OUT = 5, 0


def statistics(text: str) -> list[float]:
    """Statistics of a whole text; all are 0 for an empty one."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * (len(CLASSES) + 11)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    used = counts[counts > 0] / len(raw)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    distinct, lines = set(words), raw.split(b"\n")
    filled = [x for x in lines if x]
    ends = [w[-2:] for w in words]
    return [np.log1p(len(raw)), np.log1p(len(words)), np.log(lengths.mean()), np.log1p(lengths.std()),
            np.log(len(distinct)) / np.log(len(words) + 1), sum(map(eq, words, words[1:])) / len(words),
            float(-(used * np.log(used)).sum()), np.log1p(len(lines)), len(set(filled)) / max(1, len(filled)),
            sum(not e.isalnum() and e.isascii() and len(e) > 1 and not e[:1].isalnum() for e in ends) / len(words),
            sum(map(bytes.isupper, words)) / len(words),
            *(float(np.sqrt(counts[list(c)].sum() / len(raw))) for c in CLASSES)]


def document_statistics(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id`` and its ``statistics``, one row for every row of ``docs``; a null text counts as empty.

    ``also`` names columns to keep.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t.as_py()) for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.list_(pa.float32())), *batch.columns[2:]],
                                             ["doc_id", "statistics", *also])
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), *also), run,
                       with_columns("doc_id long, statistics array<float>", docs, also))


def fold_of(doc_id: Column) -> Column:
    """The fold of a document: the checksum of its id as text, by five."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS))


@dataclass
class QualityModel:
    """Weights of the random features, and the calibration from raw to final scores."""
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        inputs = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(inputs @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(inputs), 1)), inputs, waves])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; higher: good quality is likelier."""
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def isotonic(raw: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the share of good ones rises with the raw score; the blocks' mean scores and shares."""
    blocks: list[list[float]] = []
    for x, g, k in zip(raw, good, n):
        blocks.append([x * k, g, k])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def fit_quality(labelled: DataFrame, features: int = 384, width: float = 0.12, ridge: float = 1.0,
                bins: int = 4096, seed: int = 11) -> QualityModel:
    """Fit on all rows of ``labelled``: ``statistics``, ``label`` (0 or 1) and ``fold`` (a small integer).

    Without any labelled row, every score is 0.5.
    """
    spark = labelled.sparkSession
    size = len(CLASSES) + 11
    one = [F.col("statistics")[i].cast("double") for i in range(size)]
    moments = labelled.agg(*map(F.avg, one), *map(F.stddev_pop, one)).first()
    if moments[0] is None:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.zeros(size + 2),
                            np.zeros(1), np.full(1, 0.5))
    draw = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[:size]), np.maximum(np.array(moments[size:]), 1e-3),
                         draw.normal(0, width, (size, features)) * np.sqrt(2), draw.uniform(0, 2 * np.pi, features),
                         np.zeros(0), np.zeros(0), np.zeros(0))
    width_all = 1 + size + features

    def add_up(rows: Iterator) -> Iterator[dict[int, np.ndarray]]:
        """Normal equations of one task by fold: products of inputs, with the label as last column."""
        sums: dict[int, np.ndarray] = {}
        held: dict[int, list] = {}

        def flush(fold: int) -> None:
            x = np.hstack([model.features(np.array([r[0] for r in held[fold]])),
                           np.array([[r[1]] for r in held.pop(fold)], float)])
            sums[fold] = sums.get(fold, 0) + x.T @ x
        for row in rows:
            held.setdefault(row.fold, []).append((row.statistics, row.label))
            if len(held[row.fold]) == 2048:
                flush(row.fold)
        for fold in list(held):
            flush(fold)
        yield sums

    share_package(spark)
    sums = labelled.rdd.mapPartitions(add_up).treeReduce(
        lambda a, b: {k: a.get(k, 0) + b.get(k, 0) for k in {*a, *b}})

    def solve(folds: list[int]) -> np.ndarray:
        total = sum((sums[k] for k in folds), np.zeros((width_all + 1, width_all + 1)))
        penalty = np.diag([1e-6, *[ridge] * (width_all - 1)])
        return np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])

    model.weights = solve(list(sums))
    apart = {k: solve([f for f in sums if f != k] or [k]) for k in sums}

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(np.array(batch[0].to_pylist(), float).reshape(-1, size))
            raw = (x * np.array([apart[f] for f in batch[2].to_pylist()]).reshape(len(x), -1)).sum(1)
            place = np.clip(np.floor((raw + 0.5) / 2 * bins), 0, bins - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place), batch[1]], ["bin", "label"])

    # Raw scores are counted in bins, so that what the driver gets has a fixed size.
    counts = (map_batches(labelled.select("statistics", F.col("label").cast("int"), "fold"), unseen, "bin long, label int")
              .groupBy("bin").agg(F.sum("label"), F.count(F.lit(1))).orderBy("bin").collect())
    model.raw, model.calibrated = isotonic(*np.array([[2 * (r[0] + 0.5) / bins - 0.5, r[1], r[2]] for r in counts]).T)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", cut: float = 0.3, *also: str) -> DataFrame:
    """Learn ``label`` from the labelled documents and score all.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 if
    the score is at least ``cut``), one row for every row of ``docs``.
    Documents of the held-out fold are never learnt from.  Only the text is
    scored; null counts as empty.  Labels other than 0 and 1 are not used.
    ``also`` names columns to keep.
    """
    found = materialize(document_statistics(docs, *also))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    labelled = materialize(found.join(known.where("label IN (0, 1)"), "doc_id")
                           .withColumn("fold", fold_of(F.col("doc_id")).cast("int")).where(F.col("fold") != HELD_OUT)
                           .select("statistics", "label", "fold"))
    model = fit_quality(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(batch[1].to_pylist(), float).reshape(-1, len(CLASSES) + 11)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(model.score(found)), *batch.columns[2:]],
                                             ["doc_id", "score", *also])
    return map_batches(found, run, with_columns("doc_id long, score double", docs, also)).select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id")) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= cut).cast("int").alias("predicted"), *also)


def good_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", cut: float = 0.3) -> DataFrame:
    """The rows whose text scores at least ``cut``, with all their columns, whether or not they have an id of their own."""
    rows = docs.withColumn("_text_key", text_key())
    good = score_quality(rows, labels, label, cut, "_text_key").where("predicted = 1")
    return rows.join(good.select("_text_key").distinct(), "_text_key", "left_semi").select(docs.columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
