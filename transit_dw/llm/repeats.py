"""Removal of long repeated strings, by suffix arrays over the places where texts can repeat.

A string of ``length`` bytes is repeated wherever it starts again. Equal strings share the rarest
short gram in them (their anchor), so each text is cut into segments whose strings have the same
anchor, and only segments with equal anchors need to meet. Equal segments are merged before they
move; segments that are alike in part are compared in an enhanced suffix array. Its common-prefix
intervals, scanned with a stack, give the maximal repeats with all their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_dw.llm.records import BLOB, all_by_kind, blob_rows, by_kind, dealt, from_bytes, to_bytes
from transit_dw.llm.tables import free_name, task_count, whole_table
from transit_dw.llm.text_arrays import BLOCK, gram_hashes, slices, span_hashes, text_bytes

GRAM = 24
NO_ID = -(1 << 63)
SUFFIXES = 1 << 17
SEGMENT = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("tag", "<u2"), ("at", "<u4"), ("starts", "<u2"), ("phase", "<u2")])
SPAN = np.dtype([("doc", "<i8"), ("tag", "<u2"), ("at", "<u4"), ("end", "<u4")])


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts all starts of ``length``-byte strings into runs with the same anchor.

    Returns where each run starts, how many starts it has, and where its anchor gram lies. The
    anchor of a string is its gram with the lowest hash, the first of equal ones.
    """
    span = length - GRAM + 1
    hashes = gram_hashes(data, GRAM)
    runs, anchors = [], []
    for at in range(0, len(data) - length + 1, BLOCK):
        part = hashes[at : min(at + BLOCK, len(data) - length + 1) + span - 1]
        low, width = part & ~np.uint64(0x1FFFF) | np.arange(len(part), dtype=np.uint64), 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        if width < span:
            low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
        anchor = (low & np.uint64(0x1FFFF)).astype(np.int64) + at
        change = np.flatnonzero(np.diff(anchor, prepend=-1))
        runs.append(change + at)
        anchors.append(anchor[change])
    if not runs:
        return (np.zeros(0, np.int64),) * 3
    start, anchor = np.concatenate(runs), np.concatenate(anchors)
    stop = np.append(start[1:], len(data) - length + 1)
    # Strings lie in one text: cut runs at the last start of each text and begin anew in the next.
    first, last = ends[:-1], np.maximum(ends[1:] - length + 1, ends[:-1])
    inner = first[(first > 0) & (first < len(data) - length + 1) & (last > first)]
    extra = np.setdiff1d(inner, start)
    if extra.size:
        of = np.searchsorted(start, extra, "right") - 1
        start, anchor = np.concatenate([start, extra]), np.concatenate([anchor, anchor[of]])
        order = np.argsort(start, kind="stable")
        start, anchor = start[order], anchor[order]
        stop = np.append(start[1:], len(data) - length + 1)
    stop = np.minimum(stop, last[np.searchsorted(ends, start, "right") - 1])
    kept = stop > start
    return start[kept], (stop - start)[kept], anchor[kept]


def doc_key(doc: np.ndarray) -> np.ndarray:
    """Spreads document ids over parts; :func:`doc_part` is the same as a column."""
    bits = doc.astype(np.int64).view(np.uint64)
    return (bits ^ bits >> np.uint64(17)).view(np.int64)


def doc_part(parts: int) -> Column:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return F.pmod(doc.bitwiseXOR(F.shiftrightunsigned(doc, 17)), F.lit(parts)).cast("int")


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans of a text as one, in order."""
    spans = spans[np.lexsort((spans["at"], spans["tag"], spans["doc"]))]
    if not len(spans):
        return spans
    text = np.cumsum(np.concatenate([[0], (np.diff(spans["doc"]) != 0) | (spans["tag"][1:] != spans["tag"][:-1])]))
    reach = np.maximum.accumulate(text << 32 | spans["end"].astype(np.int64))
    new = np.concatenate([[True], (text[1:] << 32 | spans["at"][1:].astype(np.int64)) > reach[:-1]])
    first = np.flatnonzero(new)
    out = spans[first]
    out["end"] = reach[np.append(first[1:], len(spans)) - 1] & 0xFFFFFFFF
    return out


def split_equal(found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first of each group of equal segments, by document and place, and the others as spans.

    All strings of the others start earlier too, so they are repeats as a whole.
    """
    found = found[np.lexsort((found["at"], found["tag"], found["doc"], found["content"], found["anchor"]))]
    same = (found["anchor"][1:] == found["anchor"][:-1]) & (found["content"][1:] == found["content"][:-1])
    first = np.concatenate([[True] * bool(len(found)), ~same]).astype(bool)
    return found[first], spans_of(found[~first], length)


def spans_of(found: np.ndarray, length: int) -> np.ndarray:
    spans = np.empty(len(found), SPAN)
    spans["doc"], spans["tag"], spans["at"] = found["doc"], found["tag"], found["at"]
    spans["end"] = found["at"] + found["starts"] + (length - 1)
    return spans


def maximal_repeats(data: np.ndarray, at: np.ndarray, size: np.ndarray, group: np.ndarray, opens: np.ndarray,
                    length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of at least ``length`` bytes among suffixes, each with its size and all its places.

    Suffix i is the ``size[i]`` bytes of ``data`` from ``at[i]``. Only suffixes of one ``group`` are
    compared. ``opens`` marks suffixes whose left neighbour isn't known; a repeat that holds one of
    them is never taken for the rest of a longer one.
    """
    wide = int(size.max(initial=0))
    padded = np.concatenate([data, np.zeros(wide, np.uint8)])
    suffixes = np.empty((len(at), wide + 4), np.uint8)
    suffixes[:, :4] = group.astype(">u4").view(np.uint8).reshape(-1, 4)
    suffixes[:, 4:] = np.lib.stride_tricks.sliding_window_view(padded, wide)[at]
    suffixes[:, 4:][np.arange(wide) >= size[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{wide + 4}").ravel())
    rows = suffixes[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), wide + 4) - 4
    common = np.minimum(common, np.minimum(size[order[1:]], size[order[:-1]]))
    left = np.where(opens, -1 - np.arange(len(at)), padded[np.maximum(at - 1, 0)])[order]
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])
    near = np.flatnonzero(common >= length)
    if not len(near):
        return
    stack: list[tuple[int, int]] = []  # open intervals: common prefix, first suffix
    # Between two gaps in ``near`` no suffix has a long prefix in common with others.
    for block in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
        for i, prefix in zip([*block.tolist(), int(block[-1]) + 1], [*common[block].tolist(), 0]):
            first = i
            while stack and stack[-1][0] > prefix:
                long, first = stack.pop()
                if changes[i] > changes[first]:  # its places go on differently to the left
                    yield long, order[first : i + 1]
            if prefix and (not stack or stack[-1][0] < prefix):
                stack.append((prefix, first))


def later_places(own: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Spans of all places but the first of each maximal repeat among segments ``own``, whose bytes follow
    each other in ``text``."""
    starts = own["starts"].astype(np.int64)
    begin = np.cumsum(starts + length - 1) - (starts + length - 1)
    order = np.lexsort((own["at"], own["tag"], own["doc"], own["anchor"]))
    own, begin, starts = own[order], begin[order], starts[order]
    anchor = np.cumsum(np.concatenate([[0], own["anchor"][1:] != own["anchor"][:-1]]))
    segment = np.repeat(np.arange(len(own)), starts)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(starts) - starts, starts)
    # Equal strings have their anchor at the same distance.
    _, group, many = np.unique(anchor[segment] << 16 | own["phase"][segment] - offset, return_inverse=True, return_counts=True)
    kept = np.flatnonzero(many[group] > 1)
    kept = kept[np.argsort(group[kept], kind="stable")]
    segment, offset, group = segment[kept], offset[kept], group[kept]
    spans, first = [], 0
    while first < len(group):  # whole groups, together about SUFFIXES suffixes
        last = int(np.searchsorted(group, group[min(first + SUFFIXES, len(group)) - 1], "right"))
        s, o = segment[first:last], offset[first:last]
        repeats = maximal_repeats(text, begin[s] + o, starts[s] - o + length - 1, group[first:last], o == 0, length)
        # Suffixes are numbered by document and place, so the lowest is the first place.
        found = [(long, places[places != places.min()]) for long, places in repeats]
        if found:
            place = np.concatenate([p for _, p in found])
            covered = np.empty(len(place), SPAN)
            covered["doc"], covered["tag"], covered["at"] = own["doc"][s[place]], own["tag"][s[place]], own["at"][s[place]] + o[place]
            covered["end"] = covered["at"] + np.repeat([long for long, _ in found], [len(p) for _, p in found])
            spans.append(merged(covered))
        first = last
    return merged(np.concatenate(spans)) if spans else np.empty(0, SPAN)


def _tags(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tells texts with the same id apart."""
    return span_hashes(data, ends[:-1], ends[1:]).astype(np.uint16)


def _cut(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Segments of all texts, dealt by anchor; equal ones within a slice are merged at once."""
    for batch in slices(batches, "text"):
        data, ends = text_bytes(batch.column("text"))
        start, starts, anchor = segments(data, ends, length)
        row = np.searchsorted(ends, start, "right") - 1
        order = np.argsort(anchor, kind="stable")
        found = np.empty(len(start), SEGMENT)
        found["anchor"][order] = span_hashes(data, anchor[order], anchor[order] + GRAM)
        found["content"] = span_hashes(data, start, start + starts + length - 1)
        found["doc"] = batch.column("doc_id").fill_null(NO_ID).to_numpy()[row]
        found["tag"], found["at"], found["starts"] = _tags(data, ends)[row], start - ends[row], starts
        found["phase"] = anchor - start
        found, spans = split_equal(found, length)
        found = found[np.lexsort((found["at"], found["doc"]))]
        spans = merged(spans)
        yield blob_rows([*dealt(found, found["anchor"], parts, "segment"), *dealt(spans, doc_key(spans["doc"]), parts, "span")])


def _meet(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Merges equal segments; those that share their anchor with others are dealt to their documents."""
    data = all_by_kind(batches)
    found, spans = split_equal(from_bytes(data["segment"], SEGMENT), length)
    _, group, many = np.unique(found["anchor"], return_inverse=True, return_counts=True)
    found = found[many[group] > 1]
    spans = merged(np.concatenate([spans, from_bytes(data["span"], SPAN)]))
    yield blob_rows([*dealt(found, doc_key(found["doc"]), parts, "segment"), *dealt(spans, doc_key(spans["doc"]), parts, "span")])


def _fetch(texts: pa.Table, blobs: pa.Table, length: int, parts: int) -> pa.Table:
    """Adds their bytes to the segments of these texts and deals them by anchor."""
    data = by_kind(blobs.column("kind"), blobs.column("data"))
    spans = merged(from_bytes(data["span"], SPAN))
    out = list(dealt(spans, doc_key(spans["doc"]), parts, "span"))
    wanted = from_bytes(data["segment"], SEGMENT)
    wanted = wanted[np.lexsort((wanted["at"], wanted["tag"], wanted["doc"]))]
    done = set()
    for batch in slices(texts.to_batches(), "text") if len(wanted) else ():
        text, ends = text_bytes(batch.column("text"))
        found, begins = [np.empty(0, SEGMENT)], [np.empty(0, np.int64)]
        for k, key in enumerate(zip(batch.column("doc_id").fill_null(NO_ID).to_pylist(), _tags(text, ends).tolist())):
            first, last = np.searchsorted(wanted["doc"], key[0], "left"), np.searchsorted(wanted["doc"], key[0], "right")
            own = wanted[first:last][wanted["tag"][first:last] == key[1]]
            if len(own) and key not in done:
                done.add(key)
                found.append(own)
                begins.append(ends[k] + own["at"].astype(np.int64))
        own, begin = np.concatenate(found), np.concatenate(begins)
        part = (own["anchor"] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
            size = own["starts"][mine].astype(np.int64) + length - 1
            source = np.arange(size.sum()) + np.repeat(begin[mine] - (np.cumsum(size) - size), size)
            head = to_bytes(own[mine])
            out.append((int(part[mine[0]]), "segment", len(head).to_bytes(8, "little") + head + text[source].tobytes()))
    return pa.Table.from_batches([blob_rows(out)])


def _compare(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Finds the maximal repeats among segments with equal anchors."""
    data = all_by_kind(batches)
    heads = [8 + int.from_bytes(part[:8], "little") for part in data["segment"]]
    own = from_bytes([part[8:head] for part, head in zip(data["segment"], heads)], SEGMENT)
    text = np.frombuffer(b"".join(part[head:] for part, head in zip(data["segment"], heads)), np.uint8)
    spans = merged(np.concatenate([later_places(own, text, length), from_bytes(data["span"], SPAN)]))
    yield blob_rows(list(dealt(spans, doc_key(spans["doc"]), parts, "span")))


def _drop(texts: pa.Table, blobs: pa.Table, as_text: bool, part: str) -> pa.Table:
    """Takes the spans out of their texts."""
    spans = merged(from_bytes(blobs.column("data").to_pylist(), SPAN))
    kept, counts = [], []
    for batch in slices(texts.to_batches(), "text"):
        data, ends = text_bytes(batch.column("text"))
        ids, tag = batch.column("doc_id").fill_null(NO_ID).to_pylist(), _tags(data, ends)
        for k, doc in enumerate(ids):
            first, last = np.searchsorted(spans["doc"], doc, "left"), np.searchsorted(spans["doc"], doc, "right")
            mine = spans[first:last][spans["tag"][first:last] == tag[k]]
            text, at, left = data[ends[k] : ends[k + 1]], 0, []
            for a, b in zip(mine["at"].tolist(), mine["end"].tolist()):
                left.append(text[at:a])
                at = b
            left = b"".join(x.tobytes() for x in [*left, text[at:]])
            kept.append(left.decode(errors="ignore") if as_text else left)
            counts.append((len(text), len(text) - len(left), len(mine)))
    columns = {c: texts.column(c) for c in texts.column_names if c != part} | {"text": pa.array(kept, pa.string() if as_text else pa.binary())}
    return pa.table(columns | {n: pa.array(c, pa.int64()) for n, c in zip(
        ("n_bytes", "n_removed", "n_spans"), zip(*counts) if counts else ((), (), ()))})


def remove_repeats(docs: DataFrame, length: int = 100, as_text: bool = True) -> DataFrame:
    """``docs`` without bytes of strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a lower ``doc_id``, or before in the same text. Repeats are judged
    on the texts as given, overlaps count, and no string spans two documents. The result has all
    columns of ``docs``, with ``text`` as what is left, and ``n_bytes``, ``n_removed`` and ``n_spans``, the
    number of gaps, in place of columns with these names. With ``as_text`` a character that lost a byte is dropped; without it ``text`` is binary.

    A null text is empty. Rows without an id come first. Rows with the same id and text are one
    document and get the same result; other texts under one id are ordered by a checksum.
    """
    parts = task_count(docs) | 1
    part = free_name(docs, "part")
    docs = docs.drop("n_bytes", "n_removed", "n_spans").withColumn(part, doc_part(parts))
    kept = T.StructType([T.StructField("text", T.StringType() if as_text else T.BinaryType()) if f.name == "text" else f
                         for f in docs.schema.fields if f.name != part]
                        + [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")])
    texts = docs.groupBy(part)
    found = docs.select("doc_id", "text").mapInArrow(partial(_cut, length=length, parts=parts), BLOB).repartitionById(parts, "part")
    shared = found.mapInArrow(partial(_meet, length=length, parts=parts), BLOB)
    fetched = texts.cogroup(shared.groupBy("part")).applyInArrow(lambda t, b: _fetch(t, b, length, parts), BLOB)
    spans = fetched.repartitionById(parts, "part").mapInArrow(partial(_compare, length=length, parts=parts), BLOB)
    return texts.cogroup(spans.groupBy("part")).applyInArrow(lambda t, b: _drop(t, b, as_text, part), kept)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each of the ``documents`` without strings of 100 bytes that start earlier too."""
    docs = whole_table(spark, source_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return remove_repeats(docs, as_text=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
