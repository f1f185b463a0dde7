"""Exact top-k inner product search with a uniform threshold in three phases.

A score is the sum of the partial scores of a few slices of the vectors.
First, every cell of vectors gives, for each query, the best total scores among
those that lead in some slice.  The k-th best of all these is a safe cutoff: no
vector below it can be in the result.  The cutoff goes to every cell with its
query.  There, only vectors that reach an equal share of the cutoff in some slice,
and whose upper bound reaches the cutoff, are collected.  Their scores are then
resolved exactly in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idgraph.llm.rows import map_batches
from idgraph.session import materialize
from idgraph.sources.tables import read_table

#: Slices of a vector, and queries that a task scores at a time.
SLICES, QUERIES = 4, 64


def scaled(vectors: DataFrame, factor: float = 1024.0) -> DataFrame:
    """``vec_id`` and ``v``: each component times ``factor``, rounded down.

    Vectors that are null or hold null or non-finite components are left out.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & sound)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(number, lambda x: F.floor(x * factor)).alias("v")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    rows = [np.asarray(x, np.int64) for x in column.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Partial score of each slice, query and vector, exact also where computed in floating point."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    kind = np.float64 if largest < 2 ** 53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    return np.stack([queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:])])


def _by_cell(batches: Iterator[pa.RecordBatch], answer: Callable) -> Iterator[pa.RecordBatch]:
    """Hold the vectors of one cell at a time and answer the queries that follow them."""
    cell, ids, parts, vectors = None, [], [], None
    for batch in batches:
        cells, asks = (batch[k].to_numpy(zero_copy_only=False) for k in (0, 1))
        cuts = [0, *np.nonzero((np.diff(cells) != 0) | (np.diff(asks.astype(int)) != 0))[0] + 1, len(cells)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            rows = batch.slice(a, b - a)
            if cells[a] != cell:
                cell, ids, parts, vectors = cells[a], [], [], None
            own, matrix = rows[2].to_numpy(), _matrix(rows[3])
            if not asks[a]:
                ids, parts = [*ids, own], [*parts, matrix]
                continue
            if vectors is None and parts:
                width = max(p.shape[1] for p in parts)
                vectors = np.vstack([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts])
                ids, parts = np.concatenate(ids), [None]
            if not parts:
                continue
            cutoffs, keys = rows[4].to_numpy(zero_copy_only=False), rows[5].to_pylist()
            for at in range(0, len(own), QUERIES):
                some = slice(at, at + QUERIES)
                partial = _partial_scores(matrix[some], vectors)
                found = [(keys[at + n], query, *x) for n, query in enumerate(own[some].tolist())
                         for x in answer(partial[:, n], ids, query, cutoffs[some][n])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[k] for f in found], pa.int64()) for k in range(4)], ["row", "query_id", "vec_id", "score"])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].astype(np.int64).tolist()))


def _leaders(partial: np.ndarray, ids: np.ndarray, query: int, _: float, k: int) -> list[tuple[int, int]]:
    """The best total scores among the vectors that lead in some slice."""
    others = np.nonzero(ids != query)[0]
    part = partial[:, others]
    if part.shape[1] > k:
        lead = np.unique(np.argpartition(-part, k - 1, axis=1)[:, :k])
        others, part = others[lead], part[:, lead]
    return _best(ids[others], part.sum(0), k)


def _sufficient(partial: np.ndarray, ids: np.ndarray, query: int, cutoff: float, k: int) -> list[tuple[int, int]]:
    """The best of the vectors that can reach the cutoff."""
    share = cutoff / SLICES
    seen = partial >= share
    bound = np.where(seen, partial, share).sum(0)
    # Rounding of the shares is far below one, and scores are whole numbers.
    able = np.nonzero(seen.any(0) & (bound >= cutoff - 0.5) & (ids != query))[0]
    return _best(ids[able], partial[:, able].sum(0), k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, cell_rows: int = 16_384) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``, both as ``scaled`` returns them.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Ties go
    to the smaller id; a vector is no result of a query with its own id.
    With fewer vectors than ``k``, all are returned.  Each row of ``queries`` is
    answered by itself, also if it repeats an id.  Scores have to fit a long.  A task holds about ``cell_rows`` vectors and a batch of queries.
    """
    vectors = materialize(vectors)
    queries = materialize(queries.withColumn("row", F.monotonically_increasing_id()))
    cells = max(1, -(-vectors.count() // cell_rows))
    own = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int").alias("cell"),
                         F.lit(False).alias("asks"), "vec_id", "v", F.lit(0.0).alias("cutoff"),
                         F.lit(None).cast("long").alias("row"))

    def phase(asked: DataFrame, answer: Callable) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))
        dealt = own.unionByName(asked.select(every.alias("cell"), F.lit(True).alias("asks"), "vec_id", "v", "cutoff", "row"))
        dealt = dealt.repartition("cell").sortWithinPartitions("cell", "asks")
        return map_batches(dealt, lambda b: _by_cell(b, lambda *x: answer(*x, k)),
                           "row long, query_id long, vec_id long, score long")

    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = F.row_number().over(order)
    gathered = phase(queries.withColumn("cutoff", F.lit(0.0)), _leaders)
    cutoffs = (gathered.withColumn("rank", ranked).where(F.col("rank") == k)
               .select("row", F.col("score").cast("double").alias("cutoff")))
    asked = materialize(queries.join(cutoffs, "row", "left").fillna(float("-inf"), "cutoff")
                        .select("vec_id", "v", "cutoff", "row"))
    return (phase(asked, _sufficient).withColumn("rank", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, among all others."""
    vectors = scaled(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
