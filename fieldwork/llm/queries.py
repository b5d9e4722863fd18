"""The corpus operators, each applied to a whole table of ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import (filter_audit, host_rules, infill, langid, lm_scores, mixing, neighbours, packing, pii, repeats, simhash,
                           topk, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text conversion and metadata records of every crawled page."""
    return warc.derivatives(_table(spark, data_dir, "pages"), key_col="page_id", payload_col="html", uri_col="url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 5, 2, 1 takes."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_epochs=3, budget_share=1.0)
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    part = langid.fold("doc_id", 3)
    model = langid.train(docs.where(part != 1), _tokenizer("piece_bpe_32k.model"))
    held_out = F.coalesce(part == 1, F.lit(False)).alias("held_out")
    return langid.predict(docs.select("doc_id", held_out, "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of up to 1,024, next to lexical neighbours."""
    return packing.pack(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k"), window=1024, end_id=0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    cleaned = repeats.without_repeats(_table(spark, data_dir, "documents"), length=100)
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and the verdict of its own text and its source."""
    return host_rules.judge(_table(spark, data_dir, "documents"), host_col="source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.scaled_integers("embedding", 1024).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    part = langid.fold("doc_id", 7)
    scores = lm_scores.score(docs, part != 2)
    return scores.withColumn("held_out", F.coalesce(part == 2, F.lit(False)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    docs = _table(spark, data_dir, "documents")
    found = pii.detect("text", pii.train(docs))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they can run."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), part_col="source")


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text rebuilt from it."""
    made = infill.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored("output", "form"), 256).alias("restored_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
