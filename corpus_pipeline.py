"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read again by the next: toxic documents go, then exact copies, then
near copies; secrets are masked; what is left is tokenised and packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from saleshouse.llm import exact_dedup, near_dedup, packing, queries, secrets, storage, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that more likely than not are toxic go."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    own = docs.withColumnRenamed("score", "own score")
    scored = toxicity.score_toxicity(own, labels, keep=own.columns)
    return scored.where("score < 0.5").drop("score").withColumnRenamed("own score", "score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest doc_id stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near-equal SimHash fingerprints, the one with the smallest doc_id stays."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=4, distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents stay, but secrets in them are masked."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048, one row per piece."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
