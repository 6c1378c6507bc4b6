"""Token-id files: every document's ids bit-packed at a fixed width, readable at random.

A file holds, one after another,

* blocks of ``BLOCK_IDS`` ids, each id in the fewest bits that hold the largest id of the
  vocabulary, lowest bit first;
* the index: the byte offset of each block, then the id and the first token of each document
  (all 64-bit little-endian integers);
* the trailer: counts of blocks, documents and tokens, the bits per id, and a magic number.

Documents are written in ascending ``doc_id`` order, one file per range of ids. A failed or
repeated task leaves a file that no manifest names, so a reader never meets half a file.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_dw.llm.tables import open_folder, range_bounds, range_of, shared_folder, task_count, whole_table
from transit_dw.llm.text_arrays import slices, text_bytes
from transit_dw.llm.token_ids import with_end, word_cache
from transit_dw.session import materialize

BLOCK_IDS = 1 << 16
MAGIC = 0x314B50544B4F54


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    flags = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(flags[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids that :func:`pack` wrote."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    flags = np.zeros((count, 32), np.uint8)
    flags[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[: count * bits].reshape(count, bits)
    return np.packbits(flags, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes one file from documents given in order, holding one block of ids and the index."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.rest, self.blocks, self.doc_ids, self.starts = np.zeros(0, np.uint32), [0], [], []
        self.tokens = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.doc_ids.append(doc_ids.astype("<i8"))
        self.starts.append((self.tokens + offsets[:-1]).astype("<i8"))
        self.tokens += len(ids)
        self.rest = np.concatenate([self.rest, ids])
        while len(self.rest) >= BLOCK_IDS:
            self._block(self.rest[:BLOCK_IDS])
            self.rest = self.rest[BLOCK_IDS:]

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.stream.write(data)
        self.blocks.append(self.blocks[-1] + len(data))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        docs = sum(map(len, self.doc_ids))
        index = [np.array(self.blocks, "<i8"), *self.doc_ids, *self.starts,
                 np.array([len(self.blocks), docs, self.tokens, self.bits, MAGIC], "<i8")]
        for part in index:
            self.stream.write(part.tobytes())
        self.stream.close()


class TokenFile:
    """Reads a token file: any range of tokens costs the blocks that it touches."""

    def __init__(self, file):
        self.file, size = file, file.size()
        blocks, docs, self.tokens, self.bits, magic = np.frombuffer(file.read_at(40, size - 40), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        index = np.frombuffer(file.read_at(8 * (blocks + 2 * docs), size - 40 - 8 * (blocks + 2 * docs)), "<i8")
        self.blocks, self.doc_ids, self.starts = index[:blocks], index[blocks : blocks + docs], index[blocks + docs :]

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids at ``start`` up to ``stop`` of the file's ids."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        parts = []
        for k in range(first, last):
            data = self.file.read_at(int(self.blocks[k + 1] - self.blocks[k]), int(self.blocks[k]))
            parts.append(unpack(data, self.bits, min(BLOCK_IDS, self.tokens - k * BLOCK_IDS)))
        return np.concatenate(parts)[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, first token and ids, read about 16 blocks at a time."""
        ends = np.append(self.starts[1:], self.tokens)
        i = 0
        while i < len(self.doc_ids):
            j = max(i + 1, int(np.searchsorted(ends, self.starts[i] + 16 * BLOCK_IDS, "right")))
            ids = self.read(int(self.starts[i]), int(ends[j - 1]))
            for k in range(i, j):
                yield int(self.doc_ids[k]), int(self.starts[k]), ids[self.starts[k] - self.starts[i] : ends[k] - self.starts[i]]
            i = j


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encodes ``docs`` (``doc_id``, ``text``) into files in ``folder``; returns their manifest.

    Every document ends with ``end_id``; a null text is an empty one, and rows without a
    ``doc_id`` come first, under id -1. Rows that share an id follow each other in order of their text. The
    manifest has a row per file: ``part``, ``path``, ``documents``, ``tokens`` and ``first_token``,
    the number of tokens in all files before it.
    """
    parts = task_count(docs)
    bounds = range_bounds(docs, "doc_id", parts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, out, part = word_cache(tokenizer), None, 0
        bits = max(1, int(max(cache.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        system, base = open_folder(folder)
        for batch in slices(batches, "text"):
            if out is None:
                part = batch.column("part")[0].as_py()
                path = f"{base}/{part:06d}-{uuid.uuid4().hex}.tokens"
                out = TokenFileWriter(system.open_output_stream(path), bits)
            ids, offsets = with_end(*cache.encode(*text_bytes(batch.column("text"))), end_id)
            out.add(batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False), ids, offsets)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [os.path.basename(path)],
                "documents": [sum(map(len, out.doc_ids))], "tokens": [out.tokens]})

    files = (docs.select(F.col("doc_id").cast("long"), "text", range_of("doc_id", bounds).alias("part"))
             .repartitionById(len(bounds) + 1, "part").sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, "part int, path string, documents long, tokens long"))
    # A row per file, so one ordered window over them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(files).withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files of ``manifest``.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is the checksum of the
    document's ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for name, first in zip(batch.column("path").to_pylist(), batch.column("first_token").to_pylist()):
                with system.open_input_file(f"{base}/{name}") as file:
                    rows = [(doc, first + start, len(ids), zlib.crc32(ids.astype("<u4")))
                            for doc, start, ids in TokenFile(file).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    return (manifest.select("part", "path", "first_token").repartitionById(parts, "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the ``documents`` table as token-id files and reads them back, a row per document."""
    docs = whole_table(spark, source_dir, "documents")
    folder = shared_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, tokenizer, 2, folder), folder)
