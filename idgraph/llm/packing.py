"""Packing token sequences with a bounded number of open windows.

Each task reads its documents once, in order, and keeps a fixed number of open
windows.  A document's full windows are emitted at once; what is left goes
into the open window that it fills best.  If none has room, the fullest open
window is emitted and a new one opened.  The windows still open at the end of
a task are merged with those of other tasks, a bounded number at a time.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import map_batches, text_of
from idgraph.llm.tokens import encoder
from idgraph.session import materialize
from idgraph.sources.tables import read_table

PIECE = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
         "offset long, task int, open boolean")
#: Tasks whose open windows are merged together.
MERGED_TASKS = 64


class _Windows:
    """The open windows of one task: lists of pieces, found by the room that they have."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.room, self.filled = size, most, [], {}
        self.next_id = 0

    def new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, length: int) -> tuple[int, int, int | None]:
        """Put a piece in; its window, its offset there, and a window emitted to make room."""
        at, gone = bisect_left(self.room, (length, -1)), None
        if at < len(self.room):
            room, window = self.room.pop(at)
        else:
            if len(self.room) == self.most:
                gone = self.room.pop(0)[1]
            room, window = self.size, self.new_id()
        if room > length:
            insort(self.room, (room - length, window))
        return window, self.size - room, gone


def _pack_task(batches: Iterator[pa.RecordBatch], folder: str, size: int, most: int,
               end_id: int) -> Iterator[pa.RecordBatch]:
    encode, windows = encoder(folder), _Windows(size, most)
    task = TaskContext.get().partitionId()
    waiting: dict[int, list[tuple]] = {}
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "task", "open"]
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.bool_()]

    def batch(rows: list[tuple], is_open: bool) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 7
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([*columns, [task] * len(rows), [is_open] * len(rows)], types)], names)

    done: list[tuple] = []
    for docs in batches:
        for doc_id, text in zip(docs[0].to_pylist(), docs[1]):
            ids = encode.ids(text.as_py()).tobytes() + end_id.to_bytes(4, "little")
            total = len(ids) // 4
            for start in range(0, total, size):
                length = min(size, total - start)
                window, offset, gone = windows.place(length) if length < size else (windows.new_id(), 0, None)
                piece = (doc_id, start, length, ids[4 * start:4 * (start + length)], total,
                         task << 33 | window, offset)
                if length == size:
                    done.append(piece)
                    continue
                waiting.setdefault(window, []).append(piece)
                if offset + length == size:
                    done += waiting.pop(window)
                if gone is not None:
                    done += waiting.pop(gone)
            if len(done) >= 1024:
                yield batch(done, False)
                done = []
    yield batch(done, False)
    yield batch([piece for window in waiting.values() for piece in window], True)


def _merge(group: pd.DataFrame, size: int) -> pd.DataFrame:
    """Pack the pieces of open windows anew: the longest first, each where it fits best."""
    group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
    windows = _Windows(size, len(group))
    placed = [windows.place(length)[:2] for length in group["length"]]
    # Numbers from 2**32 on are free: no task opens that many windows.
    first = (int(group["task"].min()) << 33) + (1 << 32)
    return group.assign(sequence_id=[first + window for window, _ in placed], offset=[at for _, at in placed])


def pack(docs: DataFrame, tokenizer_dir: str, size: int = 1024, open_windows: int = 256, end_id: int = 0,
         carry: dict[str, Column] | None = None) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of at most ``size`` tokens.

    A document's ids are those of its whole text (null: empty) and ``end_id``.
    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    the columns of ``carry``, which may use ``ids`` (32-bit little-endian ids)
    and by default is just them.  Every row of ``docs`` is packed, also if it
    repeats an earlier one; a null ``doc_id`` stays null.
    """
    carry = {"ids": F.col("ids")} if carry is None else carry
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    plain = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    packed = map_batches(source, lambda b: _pack_task(b, tokenizer_dir, size, open_windows, end_id), PIECE)
    packed = materialize(packed.select(*plain, "task", "open", *[c.alias(n) for n, c in carry.items()]))
    left = packed.where("open").withColumn("together", F.floor(F.col("task") / MERGED_TASKS))
    merged = left.groupBy("together").applyInPandas(lambda group: _merge(group, size), left.schema)
    return packed.where("NOT open").select(*plain, *carry).unionByName(merged.select(*plain, *carry))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"],
                carry={"ids_crc32": F.crc32("ids")})
