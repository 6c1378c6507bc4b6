"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written before the next
one reads it, so a lost executor costs one stage's tasks at most. ``run`` starts from the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.llm import contamination, near_copies, packing, quality, repeats
from transit_dw.llm.tables import whole_table
from transit_dw.operators.joins import broadcast_if_small
from transit_dw.session import configure_for_scale, materialize, work_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _measured(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality grades learnt from ``labels`` reject."""
    model = quality.train(docs, whole_table(spark, sf_dir, "labels"))
    return quality.grade_texts(docs, model).where("accepted").select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each class of near-copies."""
    return near_copies.one_of_each_class(docs).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out strings of 100 bytes that start earlier too; documents of which nothing is left go."""
    return _measured(repeats.remove_repeats(docs).where("text != '' or n_removed = 0"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of ``benchmark``."""
    leaks = contamination.find_passages(docs, whole_table(spark, sf_dir, "benchmark"))
    leaks = materialize(leaks.select("doc_id").distinct())
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    configure_for_scale(spark)
    docs = whole_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
