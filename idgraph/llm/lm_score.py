"""Scoring documents by how well a language model predicts their words.

A small network guesses each word from the words on both sides.  The sum of
the log-probabilities that it gives to the words of a document is the
document's pseudo-likelihood.  The network guesses in two steps: first a class
of words, then one of the class.  Classes are learned: words that say similar
things about their neighbours share one.  The most frequent words of the corpus
stand for themselves; each other word falls into one of many buckets by its
checksum.  How likely it is within the bucket follows from counts of all words
of the corpus, a table that is joined and never gathered.  Every task trains a
copy of the network on every word of its documents, and the copies are
averaged, weighted by the words that each has seen.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import map_batches, text_of
from idgraph.session import materialize
from idgraph.sources.tables import read_table

#: Words on each side that the network sees; hidden units.
SIDE, HIDDEN = 3, 16
NEIGHBOURS = [k for k in range(-SIDE, SIDE + 1) if k]
#: Bytes of text that a task turns into words at a time (a longer text comes alone).
PART = 1 << 23

#: Inputs by word and neighbour, hidden offsets, class matrix and offsets, word vectors and offsets by class.
Weights = list[np.ndarray]


def parts(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Rows in a row whose texts have about ``PART`` bytes."""
    if batch.num_rows:
        ends = np.cumsum(pc.binary_length(batch[text]).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.nonzero(np.diff(ends // PART, prepend=-1))[0]
        cuts[0] = 0
        for start, stop in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The lower-case words of all texts in a row, and for each the number of its text."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    return owner.filter(filled).to_numpy(zero_copy_only=False), words.filter(filled).dictionary_encode()


class Vocabulary(dict):
    """Ids of the frequent words; any other word gets the id of its bucket.

    There are at least ``buckets``, and as many more as make the number of ids a square.
    """

    def __init__(self, words: list[str], buckets: int):
        super().__init__((word, i) for i, word in enumerate(words))
        self.known = len(words)
        #: Classes, and ids in each.
        self.classes = math.isqrt(self.known + buckets - 1) + 1
        #: The id beyond both ends of a document.
        self.edge = self.classes ** 2
        self.buckets = self.edge - self.known

    def __missing__(self, word: str) -> int:
        return self.known + zlib.crc32(word.encode()) % self.buckets

    def ids(self, owner: np.ndarray, words: pa.DictionaryArray, texts: int) -> np.ndarray:
        """The ids of all words, with edges around each text."""
        kinds = np.array([self[word] for word in words.dictionary.to_pylist()], np.int32)
        ids = np.full(len(words) + SIDE * (texts + 1), self.edge, np.int32)
        if len(words):
            ids[np.arange(len(words)) + SIDE * (owner + 1)] = kinds[words.indices.to_numpy()]
        return ids


def new_weights(classes: int, seed: int = 5) -> Weights:
    """Small random weights, with offsets of 0."""
    draw = np.random.default_rng(seed)
    vectors = [draw.normal(0, 0.1, s) for s in ((classes ** 2 + 1, len(NEIGHBOURS) * HIDDEN), (classes, HIDDEN), (classes, classes, HIDDEN))]
    return [w.astype(np.float32) for w in (vectors[0], np.zeros(HIDDEN), vectors[1], np.zeros(classes), vectors[2], np.zeros((classes, classes)))]


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Chances by column.  Hidden units lie between -1 and 1 and weights stay small, so this can't overflow."""
    np.exp(logits, out=logits)
    logits /= logits.sum(0)
    return logits


def _guess(weights: Weights, spots: np.ndarray, ids: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, ...]:
    """Guess the words from ``start`` to ``stop``, ordered by their spots among the classes.

    Returns their places and spots; in one column for each, their hidden units, the chances of all
    classes and those of all words of the right class; and where each class begins.
    """
    seen = weights[0][ids[start - SIDE:stop + SIDE]]
    hidden = np.tile(weights[1], (stop - start, 1))
    for j, k in enumerate(NEIGHBOURS):
        hidden += seen[SIDE + k:SIDE + k + stop - start, j * HIDDEN:(j + 1) * HIDDEN]
    spot = spots[ids[start:stop]]
    places = np.argsort(spot, kind="stable")
    places = places[np.searchsorted(spot[places], 0):]  # edges have a spot of -1
    spot, hidden = spot[places], np.tanh(hidden[places].T, order="C")
    classes = len(weights[3])
    ends = np.searchsorted(spot, np.arange(classes + 1) * classes)
    inner = np.empty((classes, len(spot)), np.float32)
    for vectors, offsets, a, b in zip(weights[4], weights[5], ends, ends[1:]):
        inner[:, a:b] = vectors @ hidden[:, a:b] + offsets[:, None]
    return places, spot, hidden, _softmax(weights[2] @ hidden + weights[3][:, None]), _softmax(inner), ends


def log_probabilities(weights: Weights, spots: np.ndarray, ids: np.ndarray, step: int = 4096) -> np.ndarray:
    """Log-probability of the id at each place, given its neighbours; 0 at edges."""
    out = np.zeros(len(ids), np.float32)
    for start in range(SIDE, len(ids) - SIDE, step):
        places, spot, _, outer, inner, _ = _guess(weights, spots, ids, start, min(start + step, len(ids) - SIDE))
        row, (kind, slot) = np.arange(len(spot)), np.divmod(spot, len(weights[3]))
        out[start + places] = np.log(np.maximum(outer[kind, row] * inner[slot, row], 1e-30))
    return out


def _learn(weights: Weights, squares: Weights, spots: np.ndarray, ids: np.ndarray, start: int, stop: int, rate: float) -> None:
    """One step of AdaGrad on the words from ``start`` to ``stop``."""
    places, spot, hidden, outer, inner, ends = _guess(weights, spots, ids, start, stop)
    if not len(places):
        return
    row, (kind, slot) = np.arange(len(spot)), np.divmod(spot, len(weights[3]))
    for error, right in ((outer, kind), (inner, slot)):
        error[right, row] -= 1
        error /= len(places)
    back = weights[2].T @ outer
    vectors, offsets = np.zeros_like(weights[4]), np.zeros_like(weights[5])
    for c, (a, b) in enumerate(zip(ends, ends[1:])):
        back[:, a:b] += weights[4][c].T @ inner[:, a:b]
        vectors[c], offsets[c] = inner[:, a:b] @ hidden[:, a:b].T, inner[:, a:b].sum(1)
    back *= 1 - hidden ** 2
    by_place = np.zeros((HIDDEN, stop - start))
    by_place[:, places] = back
    seen = np.stack([np.bincount(ids[start + k:stop + k], unit, len(spots)) for k in NEIGHBOURS for unit in by_place], 1)
    slopes = (seen.astype(np.float32), back.sum(1), outer @ hidden.T, outer.sum(1), vectors, offsets)
    for weight, square, slope in zip(weights, squares, slopes):
        square += slope ** 2
        weight -= rate * slope / np.sqrt(square + 1e-8)


def learned_classes(inputs: np.ndarray, classes: int) -> np.ndarray:
    """The spot of every id: halves, quarters and so on along the main direction in which inputs differ."""
    def halve(ids: np.ndarray, count: int) -> list[np.ndarray]:
        if count == 1:
            return [ids]
        rows = inputs[ids] - inputs[ids].mean(0)
        ids = ids[np.argsort(rows @ np.linalg.eigh(rows.T @ rows)[1][:, -1], kind="stable")]
        left = count // 2
        return halve(ids[:left * classes], left) + halve(ids[left * classes:], count - left)
    spots = np.full(classes ** 2 + 1, -1)
    spots[np.concatenate(halve(np.arange(classes ** 2), classes))] = np.arange(classes ** 2)
    return spots


def train(texts: DataFrame, vocabulary: Vocabulary, rate: float = 0.05, warm_up: int = 8,
          step: int = 8192) -> tuple[Weights, np.ndarray]:
    """Train on every word of every document; returns the weights and the spots of all ids among the classes.

    The first pass takes one document of ``warm_up``, with classes by frequency.  From what it has
    learned about each word follow the classes for the second pass, over all other documents.
    """
    weights, spots = new_weights(vocabulary.classes), np.append(np.arange(vocabulary.edge), -1)

    def run(batches: Iterator[pa.RecordBatch], start: Weights, spots: np.ndarray, first: bool) -> Iterator[pa.RecordBatch]:
        own, squares, seen = [w.copy() for w in start], [np.zeros_like(w) for w in start], 0
        for batch in batches:
            chosen = batch.filter(pc.equal(pc.equal(batch[1], 0), first))
            for rows in parts(chosen, 0):
                owner, words = words_of(rows[0])
                ids = vocabulary.ids(owner, words, rows.num_rows)
                for at in range(SIDE, len(ids) - SIDE, step):
                    _learn(own, squares, spots, ids, at, min(at + step, len(ids) - SIDE), rate)
                seen += len(words)
        if seen:
            flat = np.concatenate([w.ravel() for w in own]) * seen
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([flat.astype("<f4").tobytes()])], ["seen", "weights"])

    dealt = texts.select("text", F.pmod(F.crc32("text"), F.lit(warm_up)).alias("lot"))
    for first in (True, False):
        copies = materialize(map_batches(dealt, lambda b, w=weights, s=spots, f=first: run(b, w, s, f), "seen long, weights binary"))
        if not copies.isEmpty():
            pairs = copies.rdd.map(lambda r: (r[0], np.frombuffer(r[1], "<f4").astype(float)))
            seen, total = pairs.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
            cuts = np.cumsum([w.size for w in weights])[:-1]
            weights = [x.reshape(w.shape).astype(np.float32) for x, w in zip(np.split(total / seen, cuts), weights)]
        if first:
            old, spots = spots, learned_classes(weights[0][:-1], vocabulary.classes)
            moved = np.argsort(spots[:-1])
            for k in (4, 5):  # words take their vectors and offsets along
                flat = weights[k].reshape(vocabulary.edge, -1)
                weights[k] = flat[old[moved]].reshape(weights[k].shape)
            weights[2:4] = new_weights(vocabulary.classes)[2:4]
    return weights, spots


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all lower-case words of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in parts(batch, 0):
                words = words_of(rows[0])[1]
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)) if len(words) else []
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(n, pa.int64())], ["word", "n"])
    return materialize(map_batches(texts, run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _rare_words(ids: np.ndarray, owner: np.ndarray, words: pa.DictionaryArray,
                known: int) -> tuple[pa.Array, pa.Array]:
    """Each word outside the frequent ones, and the numbers of the texts where it stands, one for each time."""
    rare = np.nonzero(ids >= known)[0]
    codes = words.indices.to_numpy()[rare] if len(rare) else np.zeros(0, np.int32)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[rare[order]].astype(np.int32)
    first = np.nonzero(np.diff(codes, prepend=-1))[0]
    ends = pa.array(np.append(first, len(codes)).astype(np.int32))
    return words.dictionary.take(pa.array(codes[first])).cast(pa.string()), pa.ListArray.from_arrays(ends, pa.array(owner))


def chances_in_bucket(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word`` and ``chance``, its log-probability among all words of its bucket, for all but the frequent words."""
    rare = counts.where(~F.col("word").isin(list(vocabulary))) if vocabulary else counts
    rare = rare.withColumn("bucket", F.pmod(F.crc32("word"), F.lit(vocabulary.buckets)))
    # One row for each bucket, of which there is a fixed number.
    buckets = F.broadcast(rare.groupBy("bucket").agg(F.sum("n").alias("of_bucket")))
    return rare.join(buckets, "bucket").select("word", F.log(F.col("n") / F.col("of_bucket")).alias("chance"))


def score_documents(docs: DataFrame, known: int = 1024, buckets: int = 1024) -> DataFrame:
    """Train on ``docs`` and score them.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words
    of the whole text) and ``per_word``, one row for every row of ``docs``.
    Texts without words, and null texts, score 0.  The network tells the
    ``known`` most frequent words apart; every other word is predicted by its
    bucket and its share of that bucket.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    counts = word_counts(texts.select("text"))
    # Ties go in code point order.
    vocabulary = Vocabulary([r[0] for r in counts.orderBy(F.desc("n"), "word").limit(known).collect()], buckets)
    weights, spots = train(texts.select("text"), vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for every text, with the score of what the network tells apart, and one for every rare word of some texts."""
        names = ["row", "doc_id", "n_words", "guessed", "word", "texts"]
        for batch in batches:
            for rows in parts(batch, 2):
                owner, words = words_of(rows[2])
                n = rows.num_rows
                ids = vocabulary.ids(owner, words, n)
                real = ids != vocabulary.edge
                total = np.bincount(owner, log_probabilities(weights, spots, ids)[real], n)
                # Rows of a task are numbered without gaps.
                first = rows[0][0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first + np.arange(n)), rows[1], pa.array(np.bincount(owner, minlength=n)), pa.array(total, pa.float64()),
                     pa.nulls(n, pa.string()), pa.nulls(n, pa.list_(pa.int32()))], names)
                rare, where = _rare_words(ids[real], owner, words, vocabulary.known)
                n = len(rare)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, first)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                     pa.nulls(n, pa.float64()), rare, where], names)

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = materialize(map_batches(
        numbered, run, "row long, doc_id long, n_words long, guessed double, word string, texts array<int>"))
    uses = found.where("word IS NOT NULL").select("word", "row", "texts")
    inside = (uses.join(chances_in_bucket(counts, vocabulary), "word").select("row", "chance", F.explode("texts").alias("text"))
              .groupBy((F.col("row") + F.col("text")).alias("row")).agg(F.sum("chance").alias("inside")))
    total = F.col("guessed") + F.coalesce("inside", F.lit(0.0))
    return (found.where("word IS NULL").select("row", "doc_id", "n_words", "guessed").join(inside, "row", "left")
            .select("doc_id", "n_words", total.alias("log_likelihood"),
                    (total / F.greatest("n_words", F.lit(1))).alias("per_word")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model trained on all of them."""
    return score_documents(read_table(spark, data_dir, "documents"))
