"""Corpus jobs: each reads the tables of a folder and runs one operator over all their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolith.llm import (
    decontaminate,
    infill,
    language,
    licenses,
    likelihood,
    manifest,
    mixing,
    neardup,
    pii,
    quality,
    substring,
    tokens,
    topk,
)
from repolith.sources.tables import read_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    found = substring.remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with up to 15 % of their words edited."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, all spans, and a digest of the undisguised ones."""
    found = pii.find_identifiers(read_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = joined(F.filter("spans", lambda s: s.plain))
    return found.select(
        "doc_id",
        *(count(kind) for kind in pii.KINDS),
        F.sha2(plain.cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, by a model that has not seen the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = quality.with_quality(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document, sources weighing 5, 2 and 1 in turn."""
    mix = mixing.plan_mix(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, passes=2)
    taken = mix.pieces.groupBy("source_no", "start").agg(F.sum("n_words").alias("words"))
    return mix.documents.join(taken, ["source_no", "start"], "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).alias("taken"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = tokens.with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return topk.top_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document, by models that have not seen the held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = likelihood.score_texts(read_table(spark, data_dir, "documents"), ~held_out, path)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found anywhere in documents: alone, in longer lines, in comments and as tags."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of each document, tried on rows of which a seventh had their length tampered with."""
    docs = read_table(spark, data_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(
        "doc_id",
        "lang",
        manifest.digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        F.when(tampered, manifest.digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")).alias("tampered_leaf"),
    )
    proven = manifest.with_proofs(leaves, leaf="leaf", branch="lang", order="doc_id")
    proven = proven.withColumn("folded_root", manifest.fold(F.coalesce("tampered_leaf", "leaf")))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of each document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.language").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.size("language.spans").alias("n_spans"),
    )


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as fill-in-the-middle texts: form, cuts, and digests of the text made and of the text restored from it."""
    docs = infill.with_infill(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        *(F.col("infill")[name].alias(name) for name in ("n", "form", "prefix_chars", "middle_chars")),
        F.sha2(F.col("infill.text"), 256).alias("output_sha256"),
        F.sha2(infill.restore(), 256).alias("restored_sha256"),
    )
