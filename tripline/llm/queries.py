"""The operators of this package applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one row for each
document, query or piece, with digests in place of texts where those would be long. Tokenizer
files come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import (
    collocations,
    context_tree,
    near_copies,
    packing,
    personal_data,
    pieces,
    quality,
    ranked_search,
    repeats,
    sharding,
    vectors,
)
from tripline.sources.tables import shared_root

GOOD = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_model(spark: SparkSession, data_dir: str) -> quality.Model:
    """The quality model, fitted on three of four folds of the labelled documents."""
    return quality.train(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(_fold(4) != 2))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; ``held_out`` marks the fold not learnt from."""
    scored = quality.score_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), quality_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under the context-tree model and under word frequencies."""
    return context_tree.score_texts(spark, _table(spark, data_dir, "documents"), _fold(10) == 0)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    return vectors.top_products(spark, _table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur twice are gone."""
    return repeats.repeat_report(spark, _table(spark, data_dir, "documents"), 400)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of their text."""
    return pieces.digest_report(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return vectors.nearest(spark, _table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.span_report(_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_copies.copy_report(spark, _table(spark, data_dir, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 2,048 tokens."""
    return packing.pack_sequences(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into sixteen shards of equal row count."""
    path = f"{shared_root(spark)}/shuffled-{uuid.uuid4().hex}"
    sharding.write_shuffled(_table(spark, data_dir, "documents"), path)
    text = F.coalesce("row.text", F.lit(""))
    return sharding.read_shards(spark, path, 16).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words belong together most."""
    return collocations.top_collocations(spark, _table(spark, data_dir, "documents"), 2000)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.search(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 50)
