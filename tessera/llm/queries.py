"""Corpus jobs over the tables of a data folder, one per operator.

Each takes (spark, data_dir), applies its operator to every row of the table
and returns one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_copies as copies
from tessera.llm import mixing, quality
from tessera.llm.archives import read_archives, write_archives
from tessera.llm.byte_bpe import decoder, encoder
from tessera.llm.centroids import cluster_vectors
from tessera.llm.language import train_languages
from tessera.llm.near_copies import near_copy_groups
from tessera.llm.near_vectors import near_vector_groups
from tessera.llm.periodic_runs import longest_run, periodic_runs
from tessera.llm.personal_data import KINDS, span_list, train_field
from tessera.llm.secrets import KINDS as SECRET_KINDS
from tessera.llm.secrets import secrets
from tessera.llm.storage import stored
from tessera.llm.token_store import read_token_ids, write_token_ids
from tessera.session import table_path


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts; of each, the document with the largest id stays."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    return copies.mark_copies(docs, keep="largest").select(
        "doc_id",
        F.col(copies.KEEP_ID).alias("keep_id"),
        F.col(copies.GROUP_SIZE).alias("group_size"),
        F.col(copies.KEPT).alias("kept"),
        F.col(copies.DIGEST).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words a weighted mix of all sources takes of each document."""
    docs = _read(spark, data_dir, "documents", "doc_id", "source", "text")
    sized = stored(docs.select("doc_id", "source", mixing.word_count("text").alias(mixing.SIZE)), "source_mix")
    return mixing.mix_sources(sized).select(
        "doc_id",
        F.col(mixing.SIZE).alias("size"),
        F.col(mixing.SOURCE_SIZE).alias("source_size"),
        F.col(mixing.TARGET).alias("target"),
        F.col(mixing.TAKEN).alias("taken"),
    )


def _remainder(by: int):
    """crc32 of the document id as text, modulo ``by``: the split into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labels."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    labels = _read(spark, data_dir, "labels", "doc_id", "quality").where(_remainder(3) != 1)
    model = quality.train_quality(quality.labelled_sample(docs, labels, "quality"))
    return docs.select(
        "doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), model.scorer()("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "lang")
    identify = train_languages(docs.where(_remainder(4) != 2)).identifier()
    return docs.select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), identify("text").alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    groups = near_copy_groups(_read(spark, data_dir, "documents", "doc_id", "text"), words=3, threshold=0.85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and each one's number of links."""
    groups = near_vector_groups(_read(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return groups.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 40 centroids of every 64-dimensional embedding after five rounds of k-means."""
    found, centroids = cluster_vectors(_read(spark, data_dir, "embeddings", "vec_id", "embedding"))
    digests = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, components string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = _read(spark, data_dir, "documents", "doc_id", "text").select("doc_id", encoder(spark, ranks)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoder(spark, ranks)("ids"), 256).alias("decoded_sha256"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to compressed web archives and list the records read back from them."""
    folder, files = write_archives(_read(spark, data_dir, "pages", "page_id", "url", "html"))
    return read_archives(folder, files, with_payload=False).drop("url", "payload")


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to Huffman-coded files and check them as read back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder, files = write_token_ids(_read(spark, data_dir, "documents", "doc_id", "text"), path)
    return read_token_ids(folder, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and digest of what the patterns found, and all spans, of rows with a column ``spans``."""
    base = F.filter("spans", lambda s: ~s["added"])

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: ~s["added"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds), F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in every document, as counts and spans."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    return _span_report(docs.select("doc_id", train_field(docs).finder()("text").alias("spans")), KINDS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in every document, as counts and spans."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    return _span_report(docs.select("doc_id", secrets("text").alias("spans")), SECRET_KINDS)


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in every text of ``docs`` (doc_id, text): their number, the longest one,
    and digests of all runs and of the text without the repeats."""
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.select("*", longest_run(F.col("runs")).alias("longest"))
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
