"""Similarity digests of texts from their most improbable features.

Every 64-byte window of a text is a feature. Windows whose entropy is rare in the corpus are the
telling ones: among any 64 neighbours the rarest is marked, and a window marked often enough enters
the digest, a chain of Bloom filters of 2,048 bits with at most 160 features each. Two digests are
alike as far as their filters share more bits than chance explains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.llm.tables import range_bounds, range_of, task_count, whole_table
from transit_dw.llm.text_arrays import mix, slices, text_bytes

WINDOW = 64
LEAST_MARKS = 16
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
#: n * log2(n) for the counts in a window, in steps fine enough for exact sums.
_TERMS = np.round(np.arange(WINDOW + 1) * np.log2(np.maximum(1, np.arange(WINDOW + 1))) * 2**10).astype(np.int32)
#: Windows at a time, so that what is compared stays in the processor's cache.
STEP = 1 << 14
#: Entropies of 0 to 6 bits, in 1/64 bits.
LEVELS = 6 * 64 + 1


def window_entropies(data: np.ndarray) -> np.ndarray:
    """The entropy level of the bytes in each full window.

    Sliding on by a byte changes two counts only. Both are found by comparing the text with itself
    moved by 1 to 63 bytes, for all windows at once.
    """
    windows = len(data) - WINDOW + 1
    out = np.empty(max(0, windows), np.int16)
    for at in range(0, windows, STEP):
        part = data[at : min(at + STEP, windows) + WINDOW - 1]
        n = len(part) - WINDOW + 1
        later, earlier, same = np.zeros(len(part), np.uint8), np.zeros(len(part), np.uint8), np.empty(len(part), bool)
        for move in range(1, WINDOW):
            hit = np.equal(part[move:], part[:-move], out=same[move:]).view(np.uint8)
            later[:-move] += hit
            earlier[move:] += hit
        gone, come = later[: n - 1], earlier[WINDOW:]
        change = (_TERMS[gone] - _TERMS[gone + 1]) + (_TERMS[come + 1] - _TERMS[come])
        first = int(_TERMS[np.bincount(part[:WINDOW])].sum())
        sums = first + np.concatenate([[0], np.cumsum(change)])
        out[at : at + n] = np.clip(np.rint(6 * 64 - sums / 2**10), 0, LEVELS - 1)
    return out


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level by how many windows of the corpus have it, the rarest first.

    The counts cover all windows of all texts; a few hundred numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in slices(batches, "text"):
            data, _ = text_bytes(batch.column("text"))
            total += np.bincount(window_entropies(data), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "windows"])

    counts = docs.select("text").mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("n"))
    total = np.zeros(LEVELS, np.int64)
    for row in counts.collect():
        total[row.level] = row.n
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), total))] = np.arange(LEVELS)
    # Windows of one or two repeated characters say nothing about a text, however rare they are.
    ranks[:64] += LEVELS
    return ranks


def digests(data: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text, one row of ``FILTER_BITS / 8`` bytes each.

    A text in which no window is marked often enough, such as a short one, has all its windows in the
    digest; one shorter than a window is a single feature, filled up with zeros.
    """
    sizes = np.diff(ends)
    data = np.concatenate([data, np.zeros(2 * WINDOW, np.uint8)])
    keys = ranks[window_entropies(data)] << 40 | np.arange(len(data) - WINDOW + 1)
    width = 1
    while width < WINDOW:
        keys, width = np.minimum(keys[:-width], keys[width:]), 2 * width
    # Neighbourhoods of windows that lie in one text.
    last = 2 * WINDOW - 2
    inside = np.zeros(len(keys) + 1, np.int8)
    long = sizes > last
    np.add.at(inside, ends[:-1][long], 1)
    np.add.at(inside, ends[1:][long] - last, -1)
    rarest = keys[np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))] & ((1 << 40) - 1)
    # One neighbourhood after another names the same window for a while.
    change = np.flatnonzero(np.diff(rarest, prepend=-1))
    starts = rarest[change][np.diff(np.append(change, len(rarest))) >= LEAST_MARKS]
    doc = np.searchsorted(ends, starts, "right") - 1
    short = np.flatnonzero(np.bincount(doc, minlength=len(sizes)) == 0)
    windows = np.maximum(1, sizes[short] - WINDOW + 1)
    starts = np.concatenate([starts, np.repeat(ends[short] - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())])
    doc = np.concatenate([doc, np.repeat(short, windows)])
    views = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts]
    if (stubs := np.flatnonzero(sizes[doc] < WINDOW)).size:
        views[stubs] *= np.arange(WINDOW) < sizes[doc[stubs], None]
    words, value = views.view("<u8"), np.zeros(len(starts), np.uint64)
    for k in range(words.shape[1]):
        value = mix(value * np.uint64(31) + words[:, k] + np.uint64(k))
    # Each feature once a text, in order of its first place.
    order = np.lexsort((value, doc))
    first = np.ones(len(order), bool)
    first[1:] = (value[order[1:]] != value[order[:-1]]) | (doc[order[1:]] != doc[order[:-1]])
    kept = order[first]
    kept = kept[np.lexsort((starts[kept], doc[kept]))]
    doc, value = doc[kept], value[kept]
    features = np.bincount(doc, minlength=len(sizes))
    filters = np.maximum(1, -(-features // FILTER_FEATURES))
    base = np.cumsum(filters) - filters
    nth = np.arange(len(doc)) - (np.cumsum(features) - features)[doc]
    bits = value[:, None] >> (np.arange(FEATURE_BITS, dtype=np.uint64) * np.uint64(11)) & np.uint64(FILTER_BITS - 1)
    flags = np.zeros((int(filters.sum()), FILTER_BITS), np.uint8)
    flags[(base[doc] + nth // FILTER_FEATURES)[:, None], bits.astype(np.int64)] = 1
    return np.split(np.packbits(flags, axis=1), base[1:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two digests are, from 0 to 1: for each filter of the shorter one the closest of the
    other, by shared bits beyond chance, weighted by the filter's bits."""
    if len(a) > len(b):
        a, b = b, a
    own, other = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    shared = np.bitwise_count(a[:, None] & b[None]).sum(axis=2, dtype=np.int64)
    least = np.minimum(own[:, None], other[None])
    chance = np.minimum(own[:, None] * other[None] / FILTER_BITS, least - 1)
    spread = np.minimum(3 * np.sqrt(chance), (least - 1 - chance).clip(0))
    score = ((shared - chance - spread) / (least - chance - spread)).clip(0, 1).max(axis=1)
    return float((score * own).sum() / own.sum())


def as_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of another text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike they and the next texts are.

    The next document is the one with the next higher ``doc_id``, the first one after the last; rows
    with the same id follow each other in order of their text, rows without one come first. A null
    text is empty. Documents are sorted into ranges of ids, and the first document of each range is
    sent to the range before it too, so that no range waits for another.
    """
    ranks = entropy_ranks(docs)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = range_bounds(docs, "doc_id", task_count(docs))
    ranged = docs.withColumn("part", range_of("doc_id", bounds))
    # One row for each range.
    firsts = sorted(docs.select("doc_id", range_of("doc_id", bounds).alias("part")).groupBy("part")
                    .agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("first")).collect())
    before = {part: firsts[i - 1].part for i, (part, _) in enumerate(firsts)}
    edge = F.lit(None).cast("int")
    for part, first in firsts:
        edge = F.when(F.coalesce("doc_id", F.lit(-(1 << 63))) == first, F.lit(before[part])).otherwise(edge)
    rows = ranged.withColumn("copy", F.explode(F.array(
        F.struct(F.col("part").alias("to"), F.lit(False).alias("guest")), F.struct(edge.alias("to"), F.lit(True).alias("guest")))))
    rows = (rows.where("copy.to is not null").select("doc_id", "text", "copy.guest", F.col("copy.to").alias("part"))
            .repartitionById(len(bounds) + 1, "part").sortWithinPartitions("guest", "doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, filters = [], [], []  # the last document, which waits for the one after it
        for batch in slices(batches, "text"):
            guests = batch.column("guest").to_pylist()
            size = guests.index(True) + 1 if True in guests else len(guests)  # later guests only share its id
            batch = batch.slice(0, size)
            ids += batch.column("doc_id").to_pylist()
            texts += batch.column("text").to_pylist()
            filters += digests(*text_bytes(batch.column("text")), ranks)
            edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
            if edited:
                column = pa.array(edited, pa.large_string())
                others = digests(*text_bytes(column), ranks)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array([as_text(f) for f in filters[:-1]]), pa.array([as_text(f) for f in others]),
                    pa.array([likeness(a, b) for a, b in zip(filters, others)]),
                    pa.array([likeness(a, b) for a, b in zip(filters, filters[1:])])],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            ids, texts, filters = ids[-1:], texts[-1:], filters[-1:]
            if guests[size - 1]:
                return

    return rows.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, compared with edited and following texts."""
    return compare_with_edited(whole_table(spark, source_dir, "documents"))
