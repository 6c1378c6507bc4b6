"""An interpolated modified Kneser-Ney trigram model, counted in Spark and mapped into memory to score.

Counting tasks sum up word triples before they send them on. The task that gets a part writes it as
sorted arrays of hashes and counts, files that scoring tasks map instead of loading: workers on one
machine share the pages, and only what a text needs is read. A pair is kept as 32 bits of the hash of
each word, a triple as 40 bits for its first two words and 24 for the last; word counts, which tell
known from unknown words, go by 64 bits.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.llm.records import BLOB, all_by_kind, blob_rows, from_bytes, to_bytes
from transit_dw.llm.tables import brief_shuffles, open_folder, shared_folder, task_count, whole_table
from transit_dw.llm.text_arrays import lower_ascii, mix, slices, span_hashes, text_bytes, word_bounds
from transit_dw.session import materialize

START, END = np.uint64(0x5BD1E99511111111), np.uint64(0xC2B2AE3D22222222)
HALF, LAST = np.uint64(32), np.uint64(24)
MOST_PENDING = 4_000_000
ROUNDS = 3
COUNT = np.dtype([("key", "<u8"), ("count", "<u4")])
#: Most keys occur once; they are listed without a count, and a context seen once isn't listed at all.
ONCE = np.dtype([("key", "<u8")])
#: A triple with what its key lacks of the last two words.
TRIPLE = np.dtype([("key", "<u8"), ("before", "<u4"), ("rest", "u1"), ("count", "<u4")])
#: A context: how often it occurs, and how many words follow it once, twice, and more often.
CONTEXT = np.dtype([("key", "<u8"), ("total", "<u4"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4")])
MANIFEST = "kind string, part int, path string, rows long, total long, n1 long, n2 long, n3 long, n4 long"


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in lower case, with an end mark after each text, and text offsets."""
    data, ends = text_bytes(column)
    data = lower_ascii(data)
    starts, stops, offsets = word_bounds(data, ends)
    return np.insert(span_hashes(data, starts, stops), offsets[1:], END), offsets + np.arange(len(offsets))


def pairs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each word with the one before it, or the start mark."""
    before = np.concatenate([[START], words[:-1]])
    before[offsets[:-1]] = START
    return before >> HALF << HALF | words >> HALF


def triples(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each word with the two before it; start marks stand before a text."""
    pair = pairs(words, offsets)
    context = np.concatenate([[START], pair[:-1]])
    context[offsets[:-1]] = START >> HALF << HALF | START >> HALF
    return mix(context) >> LAST << LAST | pair << HALF >> HALF + np.uint64(8)


def counted_triples(words: np.ndarray, offsets: np.ndarray, own: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triples whose keys are ``own``, with their counts."""
    pair, key = pairs(words, offsets), triples(words, offsets)
    here = np.flatnonzero(own(key))
    pair, out = pair[here], np.empty(len(here), TRIPLE)
    out["key"], out["before"], out["rest"], out["count"] = key[here], pair >> HALF, pair & np.uint64(255), 1
    return summed(out)


def summed(records: np.ndarray) -> np.ndarray:
    """One record for each key, with its counts added up, in order of the keys."""
    records = records[np.argsort(records["key"])]
    first = np.flatnonzero(np.concatenate([[True] * bool(len(records)), records["key"][1:] != records["key"][:-1]]))
    out = records[first]
    if len(first):
        out["count"] = np.add.reduceat(records["count"], first, dtype=np.int64)
    return out


def counted(keys: np.ndarray) -> np.ndarray:
    found, many = np.unique(keys, return_counts=True)
    out = np.empty(len(found), COUNT)
    out["key"], out["count"] = found, many
    return out


def key_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of the upper half of a key, so that all pairs of a context share one."""
    return ((keys >> HALF) * np.uint64(parts) >> HALF).astype(np.int64)


def _by_range(records: np.ndarray, parts: int, kind: str) -> Iterator[tuple[int, str, bytes]]:
    cuts = np.searchsorted(key_part(records["key"], parts), np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        yield part, kind, to_bytes(records[cuts[part] : cuts[part + 1]])


def _count(batches: Iterator[pa.RecordBatch], parts: int, first: int, last: int) -> Iterator[pa.RecordBatch]:
    """Words and triples of the parts from ``first`` to before ``last``, sent on with their counts when many have come together."""
    pending: dict[str, list[np.ndarray]] = {"word": [], "triple": []}

    def own(keys: np.ndarray) -> np.ndarray:
        part = key_part(keys, parts)
        return (part >= first) & (part < last)

    def send() -> pa.RecordBatch:
        rows = [row for kind, found in pending.items() if found for row in _by_range(summed(np.concatenate(found)), parts, kind)]
        for found in pending.values():
            found.clear()
        return blob_rows(rows)

    for batch in slices(batches, "text"):
        words, offsets = text_words(batch.column("text"))
        pending["word"].append(counted(words[own(words)]))
        pending["triple"].append(counted_triples(words, offsets, own))
        if sum(map(len, pending["triple"])) > MOST_PENDING:
            yield send()
    yield send()


class _Files:
    """Writes arrays to a folder and lists them, after those ``listed`` before, with the counts that discounts are made of."""

    def __init__(self, folder: str, listed: list[bytes]):
        self.system, self.base = open_folder(folder)
        self.rows = [tuple(json.loads(row)) for row in listed]

    def write(self, kind: str, part: int, records: np.ndarray, counts: np.ndarray) -> None:
        name = f"{kind}-{part:06d}-{uuid.uuid4().hex}"
        with self.system.open_output_stream(f"{self.base}/{name}") as out:
            for column in records.dtype.names:
                out.write(np.ascontiguousarray(records[column]))
        few = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        self.rows.append((kind, part, name, len(records), int(counts.sum(dtype=np.int64)), *few))

    def write_followers(self, kind: str, part: int, found: np.ndarray, last: np.uint64) -> None:
        """Writes ascending keys with their counts, and the contexts that they follow."""
        once = found["count"] == 1
        self.write(f"{kind} once", part, found[once][["key"]], found["count"][once])
        self.write(kind, part, found[~once][["key", "count"]], found["count"][~once])
        before = contexts(found, last)
        before = before[before["total"] > 1]
        self.write(f"{kind} context", part, before, before["total"])

    def sent_on(self) -> list[tuple[int, str, bytes]]:
        return [(row[1], "file", json.dumps(row).encode()) for row in self.rows]

    def manifest(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in MANIFEST.split(", ")]
        types = [pa.string(), pa.int32(), pa.string()] + [pa.int64()] * 6
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in self.rows], t) for i, t in enumerate(types)], names)


def contexts(found: np.ndarray, last: np.uint64) -> np.ndarray:
    """The contexts of ascending keys whose lower ``last`` bits are the word that follows."""
    before = found["key"] >> last
    first = np.flatnonzero(np.concatenate([[True] * bool(len(found)), before[1:] != before[:-1]]))
    out = np.zeros(len(first), CONTEXT)
    if len(first):
        out["key"] = before[first]
        for name, counts in (("total", found["count"]), ("once", found["count"] == 1), ("twice", found["count"] == 2), ("more", found["count"] > 2)):
            out[name] = np.add.reduceat(counts, first, dtype=np.int64)
    return out


def _write_triples(batches: Iterator[pa.RecordBatch], folder: str, parts: int) -> Iterator[pa.RecordBatch]:
    """Writes a part's words and triples; sends on how many words each pair follows."""
    data = all_by_kind(batches)
    if not data:
        return
    files = _Files(folder, [])
    words, found = summed(from_bytes(data.pop("word", []), COUNT)), summed(from_bytes(data.pop("triple", []), TRIPLE))
    part = int(key_part((found if len(found) else words)["key"][:1], parts)[0])
    files.write("word", part, words, words["count"])
    files.write_followers("triple", part, found, LAST)
    last = (found["key"] & np.uint64((1 << 24) - 1)) << np.uint64(8) | found["rest"]
    yield blob_rows([*files.sent_on(), *_by_range(counted(found["before"].astype(np.uint64) << HALF | last), parts, "pair")])


def _write_pairs(batches: Iterator[pa.RecordBatch], folder: str, parts: int) -> Iterator[pa.RecordBatch]:
    """Writes a part's pairs; sends on how many contexts each word follows."""
    data = all_by_kind(batches)
    files, found = _Files(folder, data["file"]), summed(from_bytes(data["pair"], COUNT))
    if len(found):
        files.write_followers("pair", int(key_part(found["key"][:1], parts)[0]), found, HALF)
    yield blob_rows([*files.sent_on(), *_by_range(counted(found["key"] << HALF), parts, "follow")])


def _write_follows(batches: Iterator[pa.RecordBatch], folder: str, parts: int) -> Iterator[pa.RecordBatch]:
    data = all_by_kind(batches)
    files, follows = _Files(folder, data["file"]), summed(from_bytes(data["follow"], COUNT))
    if len(follows):
        files.write("follow", int(key_part(follows["key"][:1], parts)[0]), follows, follows["count"])
    yield files.manifest()


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2, and 3 or more."""
    if not n1 or not n2:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    third = 3 - 4 * y * n4 / n3 if n3 else 1.5
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, third], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


class TrigramModel:
    """The model's files and totals; a worker maps the files when it first scores with them."""

    def __init__(self, folder: str, rows: list, parts: int):
        self.folder, self.parts, self.maps = folder, parts, {}
        self.files = {(r.kind, r.part): (r.path, r.rows) for r in rows if r.rows}
        sums = {kind: np.sum([[r.rows, r.total, r.n1, r.n2, r.n3, r.n4] for r in rows if r.kind in (kind, f"{kind} once")] or [[0] * 6], axis=0)
                for kind in ("word", "triple", "pair", "follow")}
        self.words, self.tokens = (int(x) for x in sums["word"][:2])
        self.taken_wide = discounts(*sums["triple"][2:].tolist())
        self.taken = discounts(*sums["pair"][2:].tolist())
        self.pairs = int(sums["follow"][1])
        self.taken_below = discounts(*sums["follow"][2:].tolist())
        once, twice = sums["follow"][2:4]
        left = self.taken_below @ [0, once, twice, sums["follow"][0] - once - twice]
        #: The chance of each word of the vocabulary, an unknown one included, if nothing else is known.
        self.least = (left / self.pairs if self.pairs else 1.0) / (self.words + 1)

    def _columns(self, kind: str, part: int, dtype: np.dtype) -> dict[str, np.ndarray] | None:
        if (kind, part) not in self.files:
            return None
        if (kind, part) not in self.maps:
            name, rows = self.files[kind, part]
            data, at, columns = map_file(self.folder, name), 0, {}
            for column in dtype.names:
                size = rows * dtype[column].itemsize
                columns[column] = data[at : at + size].view(dtype[column])
                at += size
            self.maps[kind, part] = columns
        return self.maps[kind, part]

    def look_up(self, kind: str, keys: np.ndarray, dtype: np.dtype = COUNT, part_of: np.ndarray | None = None,
                last: np.uint64 = np.uint64(0)) -> np.ndarray:
        """The records of ascending keys, with zeros for those not there. The ``last`` bits may differ if they are 0 in ``keys``."""
        out = np.zeros(len(keys), dtype)
        part = key_part(keys if part_of is None else part_of, self.parts)
        cuts = np.searchsorted(part, np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            if (columns := self._columns(kind, p, dtype)) is None:
                continue
            own = keys[cuts[p] : cuts[p + 1]]
            at = np.minimum(np.searchsorted(columns["key"], own), len(columns["key"]) - 1)
            hit = columns["key"][at] >> last == own >> last
            for name in dtype.names:
                out[name][cuts[p] : cuts[p + 1]][hit] = columns[name][at[hit]]
        return out

    def score(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: how often it was seen, and its log10 probability by word counts and by the model."""
        distinct, place = np.unique(words, return_inverse=True)
        seen = self.look_up("word", distinct)["count"].astype(np.int64)
        base = np.log10((seen + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        halves = distinct >> HALF << HALF  # ascending, like the hashes themselves
        follows = self.look_up("follow", halves)["count"].astype(np.int64)
        below = (follows - self.taken_below[np.minimum(follows, 3)]) / max(1, self.pairs) + self.least
        chance = below[place]
        for keys, kind, last, taken in ((pairs(words, offsets), "pair", HALF, self.taken), (triples(words, offsets), "triple", LAST, self.taken_wide)):
            found, key_place = np.unique(keys, return_inverse=True)
            count = self.look_up(kind, found)["count"].astype(np.int64) + (self.look_up(f"{kind} once", found, ONCE)["key"] > 0)
            before, context_place = np.unique(found >> last, return_inverse=True)
            context = self.look_up(f"{kind} context", before, CONTEXT, before << last)
            single = (context["total"] == 0) & (self.look_up(f"{kind} once", before << last, ONCE, last=last)["key"] > 0)
            context["total"][single] = context["once"][single] = 1
            context = context[context_place]
            total = np.maximum(1, context["total"]).astype(float)
            left = np.where(context["total"] == 0, 1.0, (
                taken[1] * context["once"] + taken[2] * context["twice"] + taken[3] * context["more"]) / total)
            direct = (count - taken[np.minimum(count, 3)]) / total
            chance = direct[key_place] + left[key_place] * chance
        return seen[place], base[place], np.log10(chance)


def map_file(folder: str, name: str) -> np.ndarray:
    """A file's bytes, mapped into memory. One in a remote store is copied first, to a file that goes with the mapping."""
    from pyarrow import fs

    system, base = open_folder(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(f"{base}/{name}", np.uint8, "r")
    with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(f"{base}/{name}") as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy.name, np.uint8, "r")


def train(docs: DataFrame, folder: str) -> TrigramModel:
    """Counts the words, pairs and triples of all texts of ``docs`` and writes the model to ``folder``.

    Triples and pairs take much room on their way, so both are counted in rounds: each takes its share of the
    parts, and its shuffle is gone before the next one starts.
    """
    parts = task_count(docs)
    shares = [(parts * k // ROUNDS, parts * (k + 1) // ROUNDS) for k in range(ROUNDS)]

    def in_parts(rows: DataFrame, write: Callable, schema: str = BLOB) -> DataFrame:
        return rows.repartitionById(parts, "part").mapInArrow(partial(write, folder=folder, parts=parts), schema)

    with brief_shuffles(docs.sparkSession):
        counts = reduce(DataFrame.unionByName, [
            materialize(in_parts(docs.select("text").mapInArrow(partial(_count, parts=parts, first=a, last=b), BLOB), _write_triples))
            for a, b in shares])
        counts = reduce(DataFrame.unionByName, [
            materialize(in_parts(counts.where(F.col("part").between(a, b - 1)), _write_pairs)) for a, b in shares])
        # A row for each file: eight for each part.
        rows = in_parts(counts, _write_follows, MANIFEST).collect()
    return TrigramModel(folder, rows, parts)


def score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``,
    which replace columns with these names.

    Scores are log10 probabilities of the whole text and its end; ``10 ** (-score / n_tokens)`` is the
    perplexity. A null or empty text is its end alone.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = docs.drop("text").columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = text_words(batch.column("text"))
            seen, base, own = model.score(words, offsets)
            sums = [np.add.reduceat(x, offsets[:-1]) for x in ((seen > 0).astype(np.int64), base, own)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, (np.diff(offsets), sums[0], np.full(batch.num_rows, model.tokens), *sums[1:]))],
                [*kept, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(score, f"{schema}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores the ``documents`` with a model of four fifths of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = whole_table(spark, source_dir, "documents").select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    return score_texts(docs, train(docs.where("not held_out"), shared_folder(spark, "language-model")))
