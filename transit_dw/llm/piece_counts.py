"""Token counts by greedy longest-match pieces, without building the pieces.

The vocabulary becomes a trie whose nodes know what to do when no child fits: how many pieces are
then complete (popped) and at which node the rest of the word goes on. Both are worked out once, so a word
takes one pass over its bytes. Many words are matched side by side, and each distinct word once
per worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.llm.tables import whole_table
from transit_dw.llm.text_arrays import HashIndex, slices, span_hashes, text_bytes, word_bounds


def byte_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level ``tokenizers`` file as bytes.

    Such files write a byte as its Latin-1 character if that can be printed, and else as the next
    free character from U+0100 on.
    """
    from tokenizers import Tokenizer

    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printed)]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    return [bytes(byte_of[c] for c in p) for p in pieces if all(c in byte_of for c in p)]


class PieceAutomaton:
    """Counts the pieces of words, always taking the longest piece that fits.

    Every single byte is a piece, so each word can be matched. Node 0 is the root.
    """

    def __init__(self, vocabulary: list[bytes]):
        children: list[dict[int, int]] = [{}]
        final = [False]
        for piece in [*vocabulary, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    final.append(False)
                node = children[node][byte]
            final[node] = True
        fail, popped = [0] * len(children), [0] * len(children)
        queue = [0]
        for parent in queue:
            for byte, node in children[parent].items():
                queue.append(node)
                if final[node]:
                    popped[node] = 1  # the whole node is a piece; go on at the root
                    continue
                rest, pieces = fail[parent], popped[parent]
                while byte not in children[rest]:
                    pieces += popped[rest]
                    rest = fail[rest]
                fail[node], popped[node] = children[rest][byte], pieces
        self.fail, self.popped = np.array(fail, np.int32), np.array(popped, np.int32)
        edges = [(node * 256 + byte + 1, child) for node, own in enumerate(children) for byte, child in own.items()]
        self.keys, self.targets = (np.array(x) for x in zip(*sorted(edges)))
        self.edges: HashIndex | None = None

    def _next(self, nodes: np.ndarray, byte: np.ndarray) -> np.ndarray:
        if self.edges is None:  # made where it's used; the lists above travel lighter
            self.edges = HashIndex(20)
            self.edges.add(self._spread(self.keys))
        edge = self.edges.find(self._spread(nodes * 256 + byte + 1))
        return np.where(edge < 0, -1, self.targets[edge])

    @staticmethod
    def _spread(keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.uint64) * np.uint64(0x9E3779B1)  # odd, so distinct keys stay distinct

    def count(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Pieces of each byte span of ``data``."""
        order = np.argsort(starts - stops, kind="stable")  # longest first, so those at work are a prefix
        at, lengths = starts[order], (stops - starts)[order]
        nodes, pieces = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for step in range(int(lengths.max(initial=0))):
            left = np.arange(np.searchsorted(-lengths, -step, "left"))
            while len(left):
                follow = self._next(nodes[left], data[at[left] + step].astype(np.int64))
                there = follow >= 0
                nodes[left[there]] = follow[there]
                left = left[~there]
                pieces[left] += self.popped[nodes[left]]
                nodes[left] = self.fail[nodes[left]]
        left = np.flatnonzero(nodes)
        while len(left):
            pieces[left] += self.popped[nodes[left]]
            nodes[left] = self.fail[nodes[left]]
            left = left[nodes[left] != 0]
        out = np.empty_like(pieces)
        out[order] = pieces
        return out


def count_tokens(docs: DataFrame, vocabulary: list[bytes], most_words: int = 4_000_000) -> DataFrame:
    """``(doc_id, n_words, n_tokens, n_bytes)`` of each document.

    Words are runs without ASCII white space; a word is matched with a space before it, as
    vocabularies mark word starts. A null or empty text has no words and no tokens. A worker
    remembers the counts of up to ``most_words`` words.
    """
    automaton = PieceAutomaton(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = HashIndex(), np.zeros(0, np.int32)
        for batch in slices(batches, "text"):
            data, ends = text_bytes(batch.column("text"))
            starts, stops, offsets = word_bounds(data, ends)
            keys = span_hashes(data, starts, stops) | np.uint64(1)
            number = known.find(keys)
            if (new := np.flatnonzero(number < 0)).size:
                if known.count > most_words:
                    known, pieces, new = HashIndex(), np.zeros(0, np.int32), np.arange(len(keys))
                fresh, first = np.unique(keys[new], return_index=True)
                known.add(fresh)
                begin, size = starts[new[first]], (stops - starts)[new[first]]
                at = np.cumsum(size + 1) - size - 1  # each word behind a space of its own
                spaced = np.full(int((size + 1).sum()), 32, np.uint8)
                source = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
                spaced[np.arange(size.sum()) + np.repeat(np.arange(len(size)) + 1, size)] = data[source]
                pieces = np.concatenate([pieces, automaton.count(spaced, at, at + size + 1).astype(np.int32)])
                number = known.find(keys)
            total = np.concatenate([[0], np.cumsum(pieces[number], dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (np.diff(offsets), np.diff(total[offsets]), np.diff(ends)))],
                ["doc_id", "n_words", "n_tokens", "n_bytes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, n_bytes long")


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    vocabulary = byte_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(whole_table(spark, source_dir, "documents"), vocabulary)
