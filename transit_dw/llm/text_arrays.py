"""Vectorised text primitives for Arrow batches: bytes, words and 64-bit hashes.

The functions here run inside ``mapInArrow`` tasks. They see a batch of texts as one array of
UTF-8 bytes with document offsets, so words and hashes are found with a few array passes instead
of a Python loop per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

SLICE_BYTES = 4 << 20
BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: White space as ASCII knows it: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int, step: int = 1) -> np.ndarray:
    out, factor, value = np.empty(count, np.uint64), pow(base, step, 1 << 64), 1
    for i in range(count):
        out[i] = value
        value = value * factor & 0xFFFFFFFFFFFFFFFF
    return out


_POWERS = _powers(_BASE, BLOCK)
_INVERSE_LOW, _INVERSE_HIGH = _powers(_INVERSE, BLOCK), _powers(_INVERSE, BLOCK, BLOCK)
LONGEST_TEXT = BLOCK * BLOCK


#: What this worker process keeps for the tasks of one stage, by name, and that stage.
_KEPT: dict[str, object] = {}
_STAGE: list[int | None] = [None]


def kept_for_stage(name: str, make: Callable[[], object]) -> object:
    """``make()``, remembered for the tasks that this worker runs in the same stage.

    Spark uses worker processes again for later stages, which may need the memory for other things.
    """
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if stage != _STAGE[0]:
        _KEPT.clear()
        _STAGE[0] = stage
    if name not in _KEPT:
        _KEPT[name] = make()
    return _KEPT[name]


def give_back_memory() -> None:
    """Hands memory that finished work has freed back to the system; the worker process lives on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Splits batches so that each part holds about ``SLICE_BYTES`` of text, or one longer text."""
    kept_for_stage("slices", bool)
    try:
        yield from _slices(batches, text)
    finally:
        give_back_memory()


def _slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = text_bytes(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset of each text (one more than texts).

    A null text counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or ends[0] == ends[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``A``-``Z`` in lower case, all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_bounds(data: np.ndarray, ends: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run without bytes of ``apart``, and the offset of each text's first run."""
    solid = ~apart[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = ends[(ends > 0) & (ends < len(data))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, stops, np.searchsorted(starts, ends)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _scale(position: np.ndarray) -> np.ndarray:
    return _INVERSE_LOW[position & (BLOCK - 1)] * _INVERSE_HIGH[position >> 16]


def _prefix_sums(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Running polynomial sums, block by block: entry i of the block at ``at`` covers ``data[:at + i]``."""
    total, power = np.uint64(0), 1
    for at in range(0, len(data) + 1, BLOCK):
        part = data[at : at + BLOCK]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = total
        np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)] * np.uint64(power), out=sums[1:])
        sums[1:] += total
        yield at, sums
        total = sums[-1]
        power = power * pow(_BASE, BLOCK, 1 << 64) & 0xFFFFFFFFFFFFFFFF


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; ``starts`` and ``stops`` must both ascend."""
    low, high = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    i = j = 0
    for at, sums in _prefix_sums(data):
        last = at + len(sums) - 1 if at + BLOCK > len(data) else at + BLOCK - 1
        to = int(np.searchsorted(starts, last, "right"))
        low[i:to], i = sums[starts[i:to] - at], to
        to = int(np.searchsorted(stops, last, "right"))
        high[j:to], j = sums[stops[j:to] - at], to
    return mix((high - low) * _scale(starts) + (stops - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from every position that has as many."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, BLOCK):
        part = data[at : min(at + BLOCK, count) + size - 1]
        values = _BYTE_VALUES[part]
        # The sum over a sliding span of values times powers, brought back to power 0.
        powers = np.resize(_POWERS, len(part)) if len(part) <= BLOCK else np.concatenate(
            [_POWERS, _POWERS[: len(part) - BLOCK] * np.uint64(pow(_BASE, BLOCK, 1 << 64))])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
        n = len(part) - size + 1
        out[at : at + n] = (sums[size:] - sums[:-size]) * _INVERSE_LOW[:n]
    return mix(out)


class HashIndex:
    """Dense numbers for 64-bit keys, by open addressing over arrays; all calls take many keys."""

    def __init__(self, bits: int = 16):
        self.count = 0
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self.mask = np.uint64((1 << bits) - 1)
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for unknown ones. Key 0 is not allowed."""
        slot = (keys & self.mask).astype(np.int64)
        there = self.keys[slot]
        out = np.where(there == keys, self.values[slot], np.int32(-1))
        left = np.flatnonzero((there != keys) & (there != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & int(self.mask)
            there = self.keys[slot[left]]
            hit = there == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (there != 0)]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Numbers new, distinct keys in the order given."""
        values = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        self.count += len(keys)
        if self.count * 2 > len(self.keys):
            old = self.keys != 0
            keys, values = np.concatenate([self.keys[old], keys]), np.concatenate([self.values[old], values])
            self._clear(int(self.count * 3).bit_length())
        slot = (keys & self.mask).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            free = self.keys[slot[left]] == 0
            self.keys[slot[left[free]]] = keys[left[free]]
            won = self.keys[slot[left]] == keys[left]
            self.values[slot[left[won]]] = values[left[won]]
            left = left[~won]
            slot[left] = (slot[left] + 1) & int(self.mask)


#: Lower case for ASCII letters; other ASCII characters but digits become a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)


def fold_text(data: np.ndarray) -> np.ndarray:
    """Texts without case and punctuation, byte for byte: ASCII and Latin-1 letters in lower case,
    ASCII punctuation as spaces, all else as it is."""
    out = _FOLD[data]
    latin = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = latin[(data[latin] >= 0x80) & (data[latin] <= 0x9E) & (data[latin] != 0x97)]
    out[upper] += np.uint8(32)
    return out
