"""Best-fit-decreasing packing of documents into training sequences of a fixed length.

Pieces of one length are alike to a packer, so the packing is worked out over the counts of each
length, which are at most as many as a sequence has tokens, however many documents there are. A
segment tree over the open sequences' free space finds the tightest fit. Pieces then look their
place up by their length and their rank among pieces as long.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_dw.llm.tables import whole_table
from transit_dw.llm.text_arrays import slices, text_bytes
from transit_dw.llm.token_ids import with_end, word_cache
from transit_dw.session import materialize


class FreeSpaceTree:
    """A segment tree over 0..capacity: how many open sequences have just so much free space."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, free: int, sequences: int) -> None:
        node = free + self.size
        while node:
            self.open[node] += sequences
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least free space of an open sequence that still holds ``length`` tokens."""
        node = length + self.size
        while not self.open[node]:
            while node & 1:  # a right child: go on above
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.open[2 * node])
        return node - self.size


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best-fit decreasing puts pieces, given how many there are of each length.

    A row (length, rank, sequence, per sequence, offset) places the pieces of that length from that
    rank on: so many in each sequence from there on, the first at that offset. Placing one piece at
    a time would give the same packing: the tightest sequence stays the tightest until it's too full.
    """
    tree, groups, rows, sequences = FreeSpaceTree(capacity), {}, [], 0

    def put(free: int, first: int, count: int) -> None:
        if count:
            groups.setdefault(free, []).append((first, count))
            tree.add(free, count)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            free = tree.tightest(length)
            if free is None:
                new = -(-(total - rank) // (capacity // length))
                put(capacity, sequences, new)
                sequences, free = sequences + new, capacity
            first, count = groups[free].pop()
            tree.add(free, -count)
            each = min(free // length, total - rank)
            used = min(count, (total - rank) // each)
            rows.append((length, rank, first, each, capacity - free))
            rank += used * each
            put(free - each * length, first, used)
            put(free, first + used, count - used)
    return np.array(rows, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as token ids, those over ``capacity`` cut from the end into full pieces.

    ``task`` and ``rank`` number the pieces of each length within the task that made them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, task = word_cache(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, offsets = with_end(*cache.encode(*text_bytes(batch.column("text"))), end_id)
            tokens = np.diff(offsets)
            pieces = -(-tokens // capacity)
            row = np.repeat(np.arange(len(tokens)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = tokens - (pieces - 1) * capacity
            start = np.where(piece, head[row] + (piece - 1) * capacity, 0)
            length = np.where(piece, capacity, head[row])
            at, data = offsets[row] + start, ids.astype("<u4")
            crc = [zlib.crc32(data[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
            order = np.argsort(length, kind="stable")
            longs, first, many = np.unique(length[order], return_index=True, return_counts=True)
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - np.repeat(first, many) + seen[length[order]]
            seen[longs] += many
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (
                    piece.astype(np.int32), start, length, np.array(crc, np.int64),
                    np.full(len(row), task, np.int32), rank))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Each piece of each document with its place: ``sequence_id`` and ``offset`` in the sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text is one
    piece, the end id alone. Repeated rows are packed as often as they occur.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, capacity))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(counts.withColumn("earlier", F.coalesce(F.sum("pieces").over(before), F.lit(0))))
    # At most ``capacity`` rows, whatever the number of documents.
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = packing_plan(by_length, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = int(plan[:, 1].max(initial=0)) + 1
        keys = plan[:, 0] * wide + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length * wide + np.minimum(rank, wide - 1), "right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = (pieces.join(counts.select("length", "task", "earlier"), ["length", "task"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def pack_all_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of at most 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(whole_table(spark, source_dir, "documents"), tokenizer, 0)
