"""From raw documents to packed training sequences, in five stages.

Each stage gets what its predecessor kept. All but the last return the columns
of the input table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import langid, mixing, packing, pii, simhash
from fieldwork.llm.workspace import Workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no learned language better than all others together."""
    model = langid.train(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = langid.judged(docs, model)
    return docs.where((found["lang_pred"] != langid.UNKNOWN) & (found["score"] >= 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link at two bits or fewer."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each personal data span in its place; ``n_chars`` follows the text."""
    masked = docs.withColumn("text", pii.mask("text", pii.train(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the words."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), max_epochs=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 1,024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"), window=1024, end_id=0)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again by the next stage."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir), name)
    return docs
