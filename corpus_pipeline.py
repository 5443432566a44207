"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before it
kept. ``run`` stores what each stage returns and hands it to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import near_copies, packing, personal_data, quality, queries, repeats
from tripline.sources.tables import shared_root


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return quality.keep_good(docs, queries.quality_model(spark, data_dir), queries.GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that shares 80 % of its five-word shingles."""
    return near_copies.drop_near_copies(spark, docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur more than once; none is dropped."""
    return _counted(repeats.remove_repeats(spark, docs, 51, words=True))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _counted(personal_data.mask(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return packing.pack_sequences(docs, queries.tokenizer_file("word_bpe_49k.json"), ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
