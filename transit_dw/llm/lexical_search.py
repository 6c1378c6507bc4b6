"""Ranked search for whole texts among all documents, each distinct bag of words scored once.

Only the words of the searched texts matter for a score, so each document shrinks to its counts of these
words and a weight for its length. Documents that are then alike have the same scores; they form a class,
which is scored once and takes its members' place in the ranking in the order of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_dw.llm.tables import whole_table
from transit_dw.llm.text_arrays import lower_ascii, slices, span_hashes, text_bytes, word_bounds
from transit_dw.session import configure_for_scale, materialize

#: ASCII characters other than letters and digits stand between terms.
BETWEEN = np.ones(256, bool)
BETWEEN[48:58] = BETWEEN[65:91] = BETWEEN[97:123] = BETWEEN[128:] = False
#: Searched texts are taken in blocks of about so many characters, which bounds the words kept in memory.
BLOCK_CHARACTERS = 20_000_000
#: Cells of the table of points by word and class that a task holds at a time.
CELLS = 1 << 22


def term_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each term of all texts in a row, and the offset of each text's first term."""
    data, ends = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    data = lower_ascii(data)
    starts, stops, first = word_bounds(data, ends, BETWEEN)
    return span_hashes(data, starts, stops), first


def word_bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and its counts of the terms of ``vocabulary`` (ascending keys)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, first = term_keys(batch.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
            known = vocabulary[at] == keys
            document = np.repeat(np.arange(batch.num_rows), np.diff(first))
            cells, times = np.unique(document[known] * len(vocabulary) + at[known], return_counts=True)
            cuts = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                 pa.ListArray.from_arrays(cuts, pa.array(cells % len(vocabulary), pa.int32())),
                 pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))],
                ["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, length long, terms array<int>, times array<int>")


def bag_classes(bags: DataFrame, most: int) -> DataFrame:
    """One row per distinct ``(terms, times, size)`` with its ``most`` lowest document ids in order.

    Rows meet by a hash and are then compared in full. Spark cuts each class down to ``most`` rows before
    the shuffle, so copies of one text don't meet in one task.
    """
    same = ["hash", "size", "terms", "times"]
    order = Window.partitionBy(*same).orderBy("doc_id")
    first = (bags.withColumn("hash", F.xxhash64("terms", "times", "size"))
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most))
    return first.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))


class Leaders:
    """The best classes for one searched text so far."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.score, self.first, self.members = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def meet(self, score: np.ndarray, first: np.ndarray, members: pa.Array) -> None:
        new = np.flatnonzero(score >= self.least)
        if not len(new):
            return
        scores, firsts = np.concatenate([self.score, score[new]]), np.concatenate([self.first, first[new]])
        best = np.lexsort((firsts, -scores))[: self.most]
        held = len(self.members)
        self.members = [self.members[i] if i < held else members[int(new[i - held])].as_py() for i in best.tolist()]
        self.score, self.first = scores[best], firsts[best]
        if len(best) == self.most:
            self.least = int(self.score[-1])


def _search_block(docs: DataFrame, items: list, most: int) -> DataFrame:
    keys, first = term_keys(pa.array([item.text for item in items], pa.string()))
    vocabulary = np.unique(keys)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    wanted = [np.unique(np.searchsorted(vocabulary, keys[a:b]), return_counts=True) for a, b in zip(first, first[1:])]
    bags = materialize(word_bags(docs, vocabulary))
    texts, terms = bags.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row per word of the searched texts.
    found = bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, holders in found:
        weight[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * holders + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders, rows = [Leaders(most) for _ in items], max(1, CELLS // len(vocabulary))
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                size, terms, times = (batch.column(c) for c in ("size", "terms", "times"))
                row = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
                term, count = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                points = np.zeros((len(vocabulary), batch.num_rows), np.int64)
                points[term, row] = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * size.to_numpy()[row]))
                lowest = batch.column("first").to_numpy()
                for leader, (used, repeats) in zip(leaders, wanted):
                    leader.meet(repeats @ points[used], lowest, batch.column("doc_ids"))
        found = [(i, items[i].item_id, int(s), ids) for i, leader in enumerate(leaders) for s, ids in zip(leader.score, leader.members)]
        if found:
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), kinds)), ["item", "item_id", "score", "doc_ids"])

    sized = bags.where("size(terms) > 0 and doc_id is not null").withColumn("size", F.expr(f"25 + (75 * length * {texts}L) div {max(terms, 1)}L"))
    classes = bag_classes(sized.select("doc_id", "size", "terms", "times"), most)
    best = classes.select("size", "terms", "times", F.element_at("doc_ids", 1).alias("first"), "doc_ids").mapInArrow(
        score, "item int, item_id long, score long, doc_ids array<long>")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (best.select("item", "item_id", "score", F.explode("doc_ids").alias("doc_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", F.col("rank").cast("int"), "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    Terms are runs of letters and digits, ASCII letters in lower case. A term's weight falls with the number
    of documents that hold it, its points rise with its occurrences in the document, less so in long ones, and
    the points are summed over all terms of the item. Equal scores rank by ascending ``doc_id``.

    A null or empty text has no terms. Each row of ``docs`` is a document of its own, and those without a
    ``doc_id`` are counted but never returned. Rows of ``items`` with the same id and text count once;
    different texts under one id each have their own ranking.
    """
    configure_for_scale(docs.sparkSession, file_read=None)
    items = materialize(items.select(F.col("item_id").cast("long"), "text").distinct())
    characters = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + characters // BLOCK_CHARACTERS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(block == b).collect(), most) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def rank_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each item of ``benchmark``."""
    return search_documents(whole_table(spark, source_dir, "documents"), whole_table(spark, source_dir, "benchmark"))
