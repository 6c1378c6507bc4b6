"""A quality grade for documents, by ordinal regression on rated examples.

Ratings are ordered: 0 for junk, 1 for sound but toxic text, 2 for good text. One set of weights over
hashed text features places a document on a single scale, and two ascending thresholds cut that scale
into grades (a cumulative-link model). From it come the expected grade and the probability of the
best grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_dw.llm.tables import whole_table
from transit_dw.llm.text_arrays import fold_text, mix, slices, span_hashes, text_bytes, word_bounds

FEATURES = 1 << 18
GRADES = 3
STEMS = (4, 5)
MOST_EXAMPLES = 8_000


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text: their numbers, and the offset of each text's first one.

    The features are the distinct words without case and punctuation, the first four and five bytes of
    longer words, as stems that carry a meaning through inflected forms, and traits of style: how large
    a share of the words ends in the same marks, is all in capitals or repeats the word before it,
    each share in steps of a factor of four, and the order of magnitude of the word count.
    """
    data, ends = text_bytes(column)
    folded = fold_text(data)
    starts, stops, offsets = word_bounds(folded, ends)
    words = span_hashes(folded, starts, stops)
    texts = len(ends) - 1
    doc = np.repeat(np.arange(texts), np.diff(offsets))
    stems = [np.flatnonzero(stops - starts > size + 1) for size in STEMS]
    stem_hashes = [span_hashes(folded, starts[k], starts[k] + size) for k, size in zip(stems, STEMS)]
    raw_starts, raw_stops, raw_offsets = word_bounds(data, ends)
    raw_doc = np.repeat(np.arange(texts), np.diff(raw_offsets))
    last, before = data[raw_stops - 1], data[np.maximum(raw_stops - 2, raw_starts)]
    mark = np.where((last < 128) & ~_WORDLIKE[last], last.astype(np.int64) * 256 + np.where(before == last, last, 0), 0)
    capital = (data[raw_starts] - 65 < 26) & (before - 65 < 26) & (raw_stops - raw_starts > 1)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    traits, trait_doc = np.concatenate([mark, np.where(capital, 1, 0), np.where(again, 2, 0)]), np.concatenate([raw_doc, raw_doc, doc])
    pairs, many = np.unique((trait_doc << 16 | traits)[traits > 0], return_counts=True)
    count = np.maximum(1, np.diff(raw_offsets))
    share = np.floor(np.log2(many / count[pairs >> 16]) / 2).astype(np.int64)
    style = mix(((pairs & 0xFFFF) << 8 | (share + 64)).astype(np.uint64))
    size = mix((np.log2(count).astype(np.int64) // 2 + (1 << 40)).astype(np.uint64))
    number = np.concatenate([words, *stem_hashes, style, size]) & np.uint64(FEATURES - 1)
    owner = np.concatenate([doc, *(doc[k] for k in stems), pairs >> 16, np.arange(texts)])
    found = np.unique(owner.astype(np.int64) * FEATURES + number.astype(np.int64))
    return found % FEATURES, np.searchsorted(found, np.arange(texts + 1) * FEATURES)


_WORDLIKE = np.zeros(256, bool)
_WORDLIKE[48:58] = _WORDLIKE[65:91] = _WORDLIKE[97:123] = True
_WORDLIKE[[44, 46]] = True  # a comma or full stop after a word is plain style


class GradeModel:
    """Shared weights and ascending thresholds; P(grade >= k) = sigmoid(score - threshold k)."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def tails(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text has at least grade 1, 2, ..."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        return _sigmoid(np.diff(sums[offsets])[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_features(flat: np.ndarray, row: np.ndarray, grades: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` features whose texts' grades differ most surely from the rest.

    Rare words all tell something about a small sample by chance; left in, they drown the few that
    matter. The measure is the deviation of the share of texts above each threshold, in standard
    deviations, and features under 4 never count.
    """
    sure, texts = np.zeros(FEATURES), np.maximum(np.bincount(flat, minlength=FEATURES), 5)
    for k in range(1, GRADES):
        above = (grades >= k).astype(float)
        share = above.mean()
        off = np.abs(np.bincount(flat, (above - share)[row], FEATURES))
        sure = np.maximum(sure, off / np.sqrt(max(share * (1 - share), 1e-9) * texts))
    best = np.argsort(-sure, kind="stable")[:most]
    return np.sort(best[sure[best] >= 4])


def fit_grades(features: list[np.ndarray], grades: np.ndarray, most_features: int = 300,
               steps: int = 500, penalty: float = 1e-5) -> GradeModel:
    """Maximum likelihood with a ridge penalty, by gradient steps of adapted size (Adam)."""
    texts = len(grades)
    if not texts:
        return GradeModel(np.zeros(FEATURES), np.full(GRADES - 1, -40.0))
    flat, row = np.concatenate(features), np.repeat(np.arange(texts), [len(f) for f in features])
    kept = telling_features(flat, row, grades, most_features)
    column = np.searchsorted(kept, flat)
    known = column < len(kept)
    known[known] = kept[column[known]] == flat[known]
    column, row, size, at = column[known], row[known], len(kept), np.arange(texts)
    # Weights, then the first threshold and the logarithms of the gaps above it, which keep them in order.
    value = np.zeros(size + GRADES - 1)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        gaps = np.exp(value[size + 1 :])
        cuts = value[size] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, value[column], texts)
        tail = np.column_stack([np.ones(texts), _sigmoid(score[:, None] - cuts), np.zeros(texts)])
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-9)
        slope = tail * (1 - tail)
        above, below = slope[at, grades] / chance, slope[at, grades + 1] / chance
        by_cut = np.array([above[grades == k].sum() - below[grades == k - 1].sum() for k in range(1, GRADES)])
        gradient = np.concatenate([
            np.bincount(column, (below - above)[row], size) + texts * penalty * value[:size],
            [by_cut.sum()], gaps * np.cumsum(by_cut[::-1])[::-1][1:]]) / texts
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        value -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(FEATURES)
    weights[kept] = value[:size]
    return GradeModel(weights, value[size] + np.concatenate([[0], np.cumsum(np.exp(value[size + 1 :]))]))


def train(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> GradeModel:
    """Fits the model on at most ``most_examples`` rated documents, chosen by a hash of their id.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1). Rows with a null are ignored; of
    several labels for one document the lowest grade counts. Without any label all texts are accepted.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    rated = (labels.where("doc_id is not null and quality is not null and toxic is not null")
             .groupBy("doc_id").agg(F.min(grade).alias("grade")).orderBy(F.xxhash64("doc_id")).limit(most_examples))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, offsets = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grade"), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))], ["doc_id", "grade", "features"])

    # The examples are at most ``most_examples`` rows, so their ids can be broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select(F.col("doc_id").cast("long"), "text", "grade")
            .mapInArrow(extract, "doc_id long, grade int, features array<int>").toArrow())
    order = np.argsort(rows.column("doc_id").to_numpy(), kind="stable")[:most_examples]
    lists = rows.column("features").combine_chunks()
    grades = rows.column("grade").to_numpy()[order]
    return fit_grades([lists[int(i)].values.to_numpy() for i in order], grades)


def grade_texts(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_sound``, ``p_good`` and ``accepted``.

    A document is accepted if it has the best grade with a probability of at least ``least``. A null
    text is graded as an empty one. Columns of ``docs`` with these names are replaced.
    """
    weights, thresholds = model.weights, model.thresholds
    own = ["expected_grade", "p_sound", "p_good", "accepted"]
    docs = docs.drop(*own)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tails = GradeModel(weights, thresholds).tails(*text_features(batch.column("text")))
            new = [tails.sum(axis=1), tails[:, 0], tails[:, 1], tails[:, 1] >= least]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)], [*batch.schema.names, *own])

    kinds = (T.DoubleType(), T.DoubleType(), T.DoubleType(), T.BooleanType())
    return docs.mapInArrow(grade, T.StructType([*docs.schema.fields, *map(T.StructField, own, kinds)]))


def grade_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades of the ``documents`` table, learnt from the ``labels`` table."""
    docs = whole_table(spark, source_dir, "documents")
    model = train(docs, whole_table(spark, source_dir, "labels"))
    return grade_texts(docs.select("doc_id", "text"), model).drop("text")
