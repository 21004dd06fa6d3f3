"""Clean, deduplicate, mix and encode a document corpus in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
every stage's result to the shared folder and hands it to the next one. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import exact_copies, mixing, near_copies, quality
from tessera.llm.byte_bpe import decoder, encoder
from tessera.llm.storage import stored
from tessera.session import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels table, rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality.train_quality(quality.labelled_sample(docs, labels, "quality"))
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, with the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", "source", encoder(spark, ranks)("text").alias("ids"))
    return encoded.withColumn("decoded", decoder(spark, ranks)("ids").cast("string"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus_" + name.replace(" ", "_"))
    return docs
