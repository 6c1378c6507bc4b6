"""Benchmark decontamination: finds test items in documents, also with small edits.

An item may differ from a passage by an edit budget in proportion to its length. Cut into one more
piece than that budget, it must have a piece that no edit touched (the pigeonhole principle). So
each text is searched for exact pieces, and only the places around a hit are compared, with Myers'
bit-parallel edit distance. Places that share too few short runs with the item are passed over first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.llm.tables import whole_table
from transit_dw.llm.text_arrays import fold_text, gram_hashes, slices, text_bytes, word_bounds

EDIT_SHARE = 0.08
BLOCK_BYTES = 8 << 20
FILTER_BITS = 24


def plain(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as lower-case words joined by one space: bytes, text offsets, and each byte's origin."""
    folded = fold_text(data)
    starts, stops, _ = word_bounds(folded, ends)
    keep = np.zeros(len(data) + 1, bool)
    level = np.zeros(len(data) + 1, np.int8)
    level[starts] += 1
    level[stops] -= 1
    keep[:-1] = np.cumsum(level[:-1]) > 0
    follows = stops[stops < len(data)]
    # The byte after a word becomes its separator, unless another text begins there.
    keep[follows] |= ~np.isin(follows, ends)
    origin = np.flatnonzero(keep[:-1])
    out = folded[origin]
    return out, np.searchsorted(origin, ends), origin


def edit_distance(item: bytes, text: bytes, most: int) -> tuple[int, int]:
    """The fewest edits between ``item`` and any part of ``text``, and where that part ends.

    Myers' algorithm: one machine step per byte of ``text`` for all of ``item``. Gives
    ``(most + 1, -1)`` if every part is farther away than ``most``.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full, 0, size
    best, end = most + 1, -1
    for at, c in enumerate(text):
        equal = places.get(c, 0)
        x = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        plus = down | (full & ~(diagonal | up))
        minus = up & diagonal
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(x | plus)), plus & x
        if distance < best:
            best, end = distance, at + 1
    return best, end


def four_gram_codes(data: np.ndarray) -> np.ndarray:
    """A 16-bit hash of each run of four bytes."""
    if len(data) < 4:
        return np.zeros(0, np.uint16)
    value = data[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        value = value << np.uint32(8) | data[k : len(data) - 3 + k]
    return (value * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


class ItemIndex:
    """The pieces of a block of test items, to be looked up at every place of a text."""

    def __init__(self, ids: list[int], texts: list[bytes], edit_share: float):
        self.ids, self.texts = ids, texts
        self.budgets = [int(len(t) * edit_share) for t in texts]
        self.codes = [four_gram_codes(np.frombuffer(t, np.uint8)) for t in texts]
        cuts = [np.linspace(0, len(t), e + 2).astype(int) for t, e in zip(texts, self.budgets)]
        self.size = min((int(np.diff(c).min()) for c in cuts), default=1)
        rows = [(i, a) for i, c in enumerate(cuts) for a in c[:-1].tolist()]
        self.item, self.offset = np.array(rows, np.int64).reshape(-1, 2).T
        keys = [gram_hashes(np.frombuffer(texts[i][a : a + self.size], np.uint8), self.size)[0] for i, a in rows]
        order = np.argsort(np.array(keys, np.uint64), kind="stable")
        self.keys, self.item, self.offset = np.array(keys, np.uint64)[order], self.item[order], self.offset[order]
        self._mark_keys()

    def _mark_keys(self) -> None:
        bits = min(FILTER_BITS, len(self.keys).bit_length() + 8)
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[(self.keys >> self.shift).astype(np.int64)] = True

    def __getstate__(self) -> dict:
        """Without the table of key ends, which each task makes from the keys again."""
        return {name: value for name, value in self.__dict__.items() if name != "seen"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._mark_keys()

    def may_hold(self, item: int, text_codes: np.ndarray) -> bool:
        """False only if no part of a text with these codes is within the item's budget.

        An edit breaks at most four of the item's four-byte runs; all others must be in the text.
        """
        codes = self.codes[item]
        there = np.zeros(1 << 16, bool)
        there[text_codes] = True
        return np.count_nonzero(there[codes]) >= len(codes) - 4 * self.budgets[item]

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece found in ``data``: the item, and where it would start without edits."""
        grams = gram_hashes(data, self.size)
        at = np.flatnonzero(self.seen[(grams >> self.shift).astype(np.int64)])
        low, high = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        many = high - low
        piece = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        return self.item[piece], np.repeat(at, many) - self.offset[piece]


def by_piece_length(known: list[tuple[int, bytes]], edit_share: float) -> list[ItemIndex]:
    """An index for items with pieces of 1 byte, of 2 to 3, of 4 to 7, and so on.

    An index looks for pieces as long as its shortest, and short ones are found all over a text. So short
    items have indexes of their own and don't slow the search for the others.
    """
    groups: dict[int, list[tuple[int, bytes]]] = {}
    for item, text in known:
        groups.setdefault((len(text) // (int(len(text) * edit_share) + 1)).bit_length(), []).append((item, text))
    return [ItemIndex([k for k, _ in group], [t for _, t in group], edit_share) for _, group in sorted(groups.items())]


def find_passages(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """A row for each document and test item found in it, with the closest place.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Case, punctuation
    and white space don't count. The result has ``doc_id``, ``item_id``, ``edits``, ``item_chars``
    (bytes of the plain item) and ``passage``, the text found. Null and empty texts and items
    match nothing; rows without an id are kept apart by nothing and report a null id. An item is looked for at
    every place, so one of a few letters is also found inside longer words.

    Items are searched in blocks of at most ``BLOCK_BYTES``, each block against all documents, so
    the size of what every task holds doesn't depend on the number of items.
    """
    items = items.select("item_id", "text").where("length(text) > 0").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    found = None
    for block in range(max(1, blocks)):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block).collect()
        data, ends = text_bytes(pa.array([r.text for r in rows], pa.string()))
        words, offsets, _ = plain(data, ends)
        texts = [words[a:b].tobytes().strip() for a, b in zip(offsets, offsets[1:])]
        known = [(r.item_id, t) for r, t in zip(rows, texts) if t]
        part = _search(docs, by_piece_length(known, edit_share))
        found = part if found is None else found.unionByName(part)
    return found


def closest_places(index: ItemIndex, words: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
    """For each text and item within its budget: the edits, and start and end of the closest place."""
    item, start = index.hits(words)
    budget, size = np.array(index.budgets, np.int64)[item], np.array([len(t) for t in index.texts], np.int64)[item]
    # A hit lies in one text, and so does what is compared around it.
    doc = np.searchsorted(offsets, np.clip(start + size // 2, 0, max(0, len(words) - 1)), "right") - 1
    order = np.lexsort((start, item, doc))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    done: tuple[int, int, int] = (-1, -1, -1)
    for d, i, s, e, n in np.stack([doc, item, start, budget, size])[:, order].T.tolist():
        if done[:2] == (d, i) and s <= done[2] or best.get((d, i), (1,))[0] == 0:
            continue
        low, high = max(int(offsets[d]), s - 2 * e), min(int(offsets[d + 1]), s + n + 3 * e)
        done = (d, i, s + e)
        if not index.may_hold(i, codes[low : max(low, high - 3)]):
            continue
        edits, end = edit_distance(index.texts[i], words[low:high].tobytes(), e)
        if edits <= e and edits < best.get((d, i), (e + 1,))[0]:
            best[d, i] = (edits, max(low, low + end - n), low + end)
    return best


def _search(docs: DataFrame, indexes: list[ItemIndex]) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, ends = text_bytes(batch.column("text"))
            words, offsets, origin = plain(data, ends)
            codes = four_gram_codes(words)
            for index in indexes:
                best = closest_places(index, words, offsets, codes)
                if not best:
                    continue
                keys, values = zip(*best.items())
                passages = [data[origin[a] : origin[b - 1] + 1].tobytes().decode(errors="ignore") for _, a, b in values]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([d for d, _ in keys])), pa.array([index.ids[i] for _, i in keys], pa.int64()),
                     pa.array([v[0] for v in values], pa.int32()), pa.array([len(index.texts[i]) for _, i in keys], pa.int32()),
                     pa.array(passages)], ["doc_id", "item_id", "edits", "item_chars", "passage"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, edits int, item_chars int, passage string")


def find_leaked_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table in the ``documents`` table."""
    return find_passages(whole_table(spark, source_dir, "documents"), whole_table(spark, source_dir, "benchmark"))
