"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns its whole result.

``documents`` holds doc_id and text, ``labels`` judgements of documents, ``pages`` page_id, url and html, ``embeddings`` vec_id
and embedding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from saleshouse.llm import (archives, centroids, exact_dedup, hosts, matrices, near_dedup, packing, secrets, shingle_sets, storage, subwords,
                            toxicity)

#: Verdict, host and beginning of the path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: The id that ends each document in packed sequences.
END_ID = 1


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then look each one up in the capture index and read it back."""
    captures = _table(spark, source_dir, "pages").select(F.col("page_id").alias("capture_id"), "url", "html")
    archive = archives.write_archive(captures)
    found = archives.find_captures(archive, captures.select("url", "capture_id"))
    return archives.read_records(archive, found, keep_payload=False).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's reputation.

    A page counts as bad if the label with its id has quality 0.
    """
    outcomes = _table(spark, source_dir, "labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return hosts.judge_urls(_table(spark, source_dir, "pages"), outcomes, URL_RULES)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group with identical texts."""
    return exact_dedup.duplicate_report(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group that links of up to four bits put it in."""
    return near_dedup.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, distance=4)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, source_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(_table(spark, source_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def matrix_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as matrices of token ids; returns where each piece of a document lies."""
    placed = matrices.write_matrices(_table(spark, source_dir, "documents"), storage.new_folder(spark, "matrices"),
                                     tokenizer_file("byte_bpe_50k.json"), END_ID)
    return storage.stored(placed, "matrix-pieces")


def piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests, with the bytes they span."""
    encoded = subwords.encode_documents(_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"),
                          (F.element_at("bounds", -1) - F.element_at("bounds", 1)).alias("spanned_bytes"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them lie."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.rank == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s.rank < secrets.KINDS.index("random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_list(known), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))


def shared_shingle_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return shingle_sets.shingle_groups(_table(spark, source_dir, "documents"), shingle_words=2, percent=80)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance to the centroid, and how far clusters spread."""
    placed = storage.stored(centroids.cluster_vectors(_table(spark, source_dir, "embeddings"), clusters=40, rounds=5), "clusters")
    inertia = (placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    return placed.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
