"""From raw documents to packed training sequences.

Every stage is a function ``(spark, docs, source_dir) -> DataFrame`` over the documents that its predecessor kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.digest_merge import drop_repeated_texts
from tidewater.llm.group_join import keep_one_of_each
from tidewater.llm.jobs import SOURCE_WEIGHTS
from tidewater.llm.labelled import crc_remainder
from tidewater.llm.quality_ranking import keep_good_documents
from tidewater.llm.sequence_packing import pack_documents
from tidewater.llm.source_mixing import take_mix
from tidewater.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model accepts; a quarter of the labels stays unseen for evaluation."""
    return keep_good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), crc_remainder("doc_id", 4) != 2)


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_repeated_texts(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, F.array("source"), SOURCE_WEIGHTS)


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces and their places in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", dissimilar_documents),
    ("source mixing", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in turn, each result written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
