"""Finding personal data, and words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Each
distinct value is a protected entity.  Words that stand near an entity may
reveal it even where it is removed, such as its owner's rare name.  How much a
word reveals is estimated from the whole corpus: the pointwise mutual
information of word and entity, as a share of the entity's own information
content.  The share is smoothed by the probability that the two don't stand
together by chance, so that entities of one or two texts are judged as well.
Words above a threshold are marked wherever they occur.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import map_batches, numbered, text_key, text_of
from idgraph.session import materialize
from idgraph.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\W\d_]+")
#: Slots of the filters for words and for copied texts; their size never changes.
SLOTS = 1 << 20


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``EMAIL``, found from their @ signs: only there is the pattern tried."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data that the patterns find, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    if not DIGIT.search(text):
        return found
    for match in IP.finditer(text) if text.count(".") > 2 else ():
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256 for p in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() > 15:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(DIGIT.findall(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _neighbours(words: list[tuple[str, int, int]], start: int, stop: int, near: int) -> set[str]:
    """The ``near`` words on each side of a span; ``words`` are all words of the text, with their places."""
    before = bisect_right(words, start, key=lambda w: w[2])
    after = bisect_left(words, stop, key=lambda w: w[1])
    return {w[0] for w in words[max(0, before - near):before] + words[after:after + near]}


def _entities(batches: Iterator[pa.RecordBatch], near: int) -> Iterator[pa.RecordBatch]:
    """The spans of every document, and for each entity the words up to ``near`` words away."""
    for batch in batches:
        out = []
        for text in batch[2]:
            text = text.as_py()
            spans, pairs = base_spans(text), set()
            words = [(m[0].lower(), *m.span()) for m in WORD.finditer(text)] if spans else []
            for kind, start, end in spans:
                entity = f"{kind}:{re.sub('[ ().-]', '', text[start:end]) if kind in ('card', 'phone') else text[start:end].lower()}"
                pairs |= {(entity, word) for word in _neighbours(words, start, end, near)}
            out.append(([dict(zip(("kind", "start", "stop"), s)) for s in spans],
                        [dict(zip(("entity", "word"), p)) for p in sorted(pairs)]))
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
        pair = pa.struct([("entity", pa.string()), ("word", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [batch[0], batch[1], *(pa.array([o[k] for o in out], pa.list_(t)) for k, t in enumerate((span, pair)))],
            ["doc_id", "text_key", "spans", "pairs"])


def _slot(word: str | bytes) -> int:
    return zlib.crc32(word if isinstance(word, bytes) else word.encode("utf-8", "surrogatepass")) & (SLOTS - 1)


def _word_counts(batches: Iterator[pa.RecordBatch], copied: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word stands.

    A text in a slot of ``copied`` may have copies elsewhere.  It comes back as it is, to be counted later.
    """
    for batch in batches:
        counts, later = Counter(), []
        for key, text in zip(batch[0].to_pylist(), batch[1]):
            if copied is not None and copied[_slot(key)]:
                later.append((key, text.as_py()))
            else:
                counts.update({word.lower() for word in set(WORD.findall(text.as_py()))})
        n, m = len(counts), len(later)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*counts, *[None] * m], pa.string()), pa.array([*counts.values(), *[None] * m], pa.int64()),
             pa.array([None] * n + [k for k, _ in later], pa.binary()), pa.array([None] * n + [t for _, t in later], pa.string())],
            ["word", "n", "text_key", "text"])


def texts_with_word(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``word`` and ``of_word``, the number of different ``texts`` in which it stands.

    ``keys`` has the ``text_key`` of every row.  Only texts that may have copies are shuffled.
    """
    schema = "word string, n long, text_key binary, text string"
    copied = _slots(keys.groupBy(F.col("text_key").alias("word")).count().where("count > 1"), F.lit(1))
    first = materialize(map_batches(texts.select("text_key", "text"), lambda b: _word_counts(b, copied), schema))
    once = first.where("text IS NOT NULL").select("text_key", "text").dropDuplicates(["text_key"])
    counts = first.where("word IS NOT NULL").unionByName(map_batches(once, _word_counts, schema))
    return counts.groupBy("word").agg(F.sum("n").alias("of_word"))


def _wanted(text: str, slots: np.ndarray) -> set[str]:
    """The words of a text, as written, that pass the filter."""
    return {w for w in set(WORD.findall(text)) if slots[_slot(w.lower())]}


def _occurrences(batches: Iterator[pa.RecordBatch], slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Where words that pass the filter stand in each document."""
    for batch in batches:
        rows = []
        for doc_id, key, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
            text = text.as_py()
            wanted = _wanted(text, slots)
            if wanted:
                rows += [(doc_id, key, m[0].lower(), *m.span()) for m in WORD.finditer(text) if m[0] in wanted]
        kinds = (pa.int64(), pa.binary(), pa.string(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                         ["doc_id", "text_key", "word", "start", "stop"])


def _slots(words: DataFrame, value: Column) -> np.ndarray:
    """A table of fixed size: the largest ``value`` of the words in each slot; 0 where there are none."""
    slots = np.zeros(SLOTS, np.int32)
    slot = F.crc32("word").bitwiseAND(F.lit(SLOTS - 1))
    for at, n in words.groupBy(slot.alias("slot")).agg(F.max(value.cast("int"))).collect():
        slots[at] = n
    return slots


def find_private_data(docs: DataFrame, near: int = 4, disclosure: float = 0.9) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, stop in code points) for every row of ``docs``.

    A word counts as a term that discloses an entity if it stands within
    ``near`` words of it and its mutual information with the entity, times the
    probability that they don't stand together by chance, is at least
    ``disclosure`` of the entity's information content.  One of the ``2 * near``
    neighbours is expected to belong to the entity; every text that has both
    speaks for this one.  Copies of a text count once.  A null text counts as
    empty.  Rows without a ``doc_id`` and rows that repeat one are judged by their own text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), text_of().alias("text"))
    found = materialize(map_batches(
        texts, lambda b: _entities(b, near),
        "doc_id long, text_key binary, spans array<struct<kind string, start int, stop int>>, "
        "pairs array<struct<entity string, word string>>"))
    total = F.lit(float(max(2, found.select("text_key").distinct().count())))
    pairs = (found.where(F.size("pairs") > 0).select("text_key", F.explode("pairs").alias("p"))
             .select("text_key", "p.entity", "p.word").distinct())
    near_entity = pairs.groupBy("entity").agg(F.countDistinct("text_key").alias("of_entity"))
    both = pairs.groupBy("entity", "word").agg(F.count(F.lit(1)).alias("together"))
    content = -F.log(F.col("of_entity") / total)
    shared = F.log(F.col("together") * total / (F.col("of_word") * F.col("of_entity")))
    disclosed = shared / (1 + 2 * near * F.exp(-F.col("together") * shared)) >= disclosure * content
    terms = materialize(both.join(near_entity, "entity").join(texts_with_word(texts, found), "word")
                        .where(disclosed).select("word").distinct())
    slots = _slots(terms, F.lit(1))
    placed = map_batches(texts, lambda b: _occurrences(b, slots),
                         "doc_id long, text_key binary, word string, start int, stop int")
    # Rows with the same id and text have the same terms, which the set holds once.
    added = (placed.join(terms, "word").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.sort_array(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "stop"))).alias("terms")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return found.join(added, same, "left").select("doc_id", F.concat(
        "spans", F.coalesce("terms", F.array().cast("array<struct<kind string, start int, stop int>>"))).alias("spans"))


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data generalised to its kind, such as ``<email>``, and disclosing terms removed.

    Every row comes back once, also if it has no id or repeats one.
    """
    rows = numbered(docs)
    marked = find_private_data(rows.select(F.col("_row").alias("doc_id"), "text"), **options).toDF("_row", "_spans")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch[1].to_pylist(), batch[2].to_pylist()):
                out, at = [], 0
                for span in sorted(spans, key=lambda s: (s["start"], -s["stop"])):
                    if span["start"] >= at:
                        out += [text[at:span["start"]], "" if span["kind"] == "term" else f"<{span['kind']}>"]
                    at = max(at, span["stop"])
                texts.append("".join([*out, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(texts, pa.string())], ["_row", "_text"])

    hit = marked.where(F.size("_spans") > 0)
    cleaned = map_batches(rows.join(hit, "_row").select("_row", text_of(), "_spans"), clean, "_row long, _text string")
    return rows.join(cleaned, "_row", "left").select(
        *[F.coalesce("_text", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns])


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All personal data in every document: counts by kind, the spans, and a checksum of the base kinds."""
    found = find_private_data(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, KINDS[:4]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
