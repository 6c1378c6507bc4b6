"""Harmonic packing: training sequences filled with a fixed number of pieces of one length.

The sequence length divided by 1, 2, 4, ... gives the classes, and a document is cut into the fewest
pieces that fit them exactly. A sequence of the class ``1/k`` takes ``k`` pieces, so every task fills its
own sequences without knowing the others' pieces, and no document is moved.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.llm.tables import whole_table
from transit_dw.llm.text_arrays import slices, text_bytes
from transit_dw.llm.token_ids import with_end, word_cache
from transit_dw.session import materialize

PIECES = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens"))])
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def cut_to_classes(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece: whole sequences first, then ever smaller powers of two."""
    whole = tokens // capacity
    sizes = capacity >> np.arange(1, capacity.bit_length())
    rest = (tokens[:, None] & sizes) != 0
    document = np.repeat(np.arange(len(tokens)), whole + rest.sum(1))
    length = np.full(len(document), capacity, np.int64)
    first = np.cumsum(whole + rest.sum(1)) - rest.sum(1)  # a document's first piece below a whole sequence
    row, size = np.nonzero(rest)
    length[first[row] + np.arange(len(row)) - (np.cumsum(rest.sum(1)) - rest.sum(1))[row]] = sizes[size]
    start = np.cumsum(length) - length
    return document, start - (np.cumsum(tokens) - tokens)[document], length


class SequenceFiller:
    """Gives pieces their places; those of a sequence that isn't full yet wait for the next call."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.waiting = PIECES.empty_table()

    def _place(self, pieces: pa.Table, length: np.ndarray, each: np.ndarray, rank: np.ndarray) -> pa.Table:
        """Pieces in order of their class and ``rank``, with ``each`` of them in a sequence."""
        opens = rank % each == 0
        sequence = self.next + np.cumsum(opens) - 1
        self.next += int(opens.sum())
        return (pieces.append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(rank % each * length, pa.int64())))

    def _by_class(self, pieces: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces class by class, with their length, their rank in the class and its size."""
        length = pieces.column("length").to_numpy()
        order = np.argsort(-length, kind="stable")
        length = length[order]
        _, first, size = np.unique(-length, return_index=True, return_counts=True)
        return pieces.take(pa.array(order)), length, np.arange(len(length)) - np.repeat(first, size), np.repeat(size, size)

    def add(self, pieces: pa.Table) -> pa.Table:
        pieces, length, rank, size = self._by_class(pa.concat_tables([self.waiting, pieces]))
        each = self.capacity // length
        full = rank < size // each * each
        self.waiting = pieces.filter(pa.array(~full))
        return self._place(pieces.filter(pa.array(full)), length[full], each[full], rank[full])

    def finish(self) -> pa.Table:
        """The last pieces of each class, in sequences of 1, 2, 4, ... pieces, whose length needs no padding."""
        pieces, length, rank, size = self._by_class(self.waiting)
        each, before = np.ones(len(rank), np.int64), np.zeros(len(rank), np.int64)
        for bit in range(self.capacity.bit_length() - 1, -1, -1):
            here = ((size >> bit) & 1 == 1) & (rank >= (size >> bit + 1) << bit + 1)
            each[here], before[here] = 1 << bit, ((size >> bit + 1) << bit + 1)[here]
        return self._place(pieces, length, each, rank - before)


def pack_harmonic(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Each piece of each document with its place: ``sequence_id`` and ``offset`` in the sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's tokens are those of its
    text and ``end_id``, so a null or empty text is one token. Repeated rows are packed as often as they
    occur. ``capacity`` must be a power of two. Every sequence is full, except a few at the end of each task
    whose length is a smaller power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, filler = word_cache(tokenizer), SequenceFiller(capacity, TaskContext.get().partitionId() << 40)
        for batch in slices(batches, "text"):
            ids, offsets = with_end(*cache.encode(*text_bytes(batch.column("text"))), end_id)
            tokens, data = np.diff(offsets), ids.astype("<u4")
            document, start, length = cut_to_classes(tokens, capacity)
            at = offsets[document] + start
            crc = [zlib.crc32(data[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
            cut = [batch.column("doc_id").take(pa.array(document)), *(pa.array(c, pa.int64()) for c in (start, length, crc, tokens[document]))]
            yield from filler.add(pa.Table.from_arrays(cut, schema=PIECES)).to_batches()
        yield from filler.finish().to_batches()

    # Written once: a task that runs again elsewhere can't mix its sequences with those of its first run.
    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PLACED))


def pack_in_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of at most 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_harmonic(whole_table(spark, source_dir, "documents"), tokenizer, 0)
