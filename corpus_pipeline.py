"""Corpus preparation, from raw documents to a training mix.

Five stages in order: drop low quality, keep one of each group of near copies,
drop documents that hold benchmark items, mask personal data, and mix the
sources. ``run(spark, data_dir)`` applies them to the ``documents`` table of a
folder that also has ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolith.llm import decontaminate, mixing, neardup, pii, quality
from repolith.llm.staging import stage
from repolith.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labels accepts."""
    return quality.drop_low_quality(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return neardup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with identifiers masked, and their length in step."""
    return pii.mask_identifiers(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: pieces of documents by slot, sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), share=1.0, passes=2).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_clean_of_benchmarks),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage; each stage's documents are written to the shared work folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"corpus-{name}")
    return docs
