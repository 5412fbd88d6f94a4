"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import mixing, packing, shingle_join, toxicity
from clickpulse.llm.common import stored
from clickpulse.llm.queries import read_table, word_tokenizer


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; learns from the stored labels."""
    model = toxicity.train_toxicity(docs, read_table(spark, base_dir, "labels"), F.lit(False))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return shingle_join.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that the sources meet their target weights."""
    return mixing.mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [("toxicity", reject_toxic), ("near_duplicates", drop_near_copies), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
