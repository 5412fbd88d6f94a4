"""The operators applied to the stored tables under a folder.

Each function takes ``(spark, base_dir)`` and returns a DataFrame over all rows
of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import chat, chunk_codec, edit_counts, filter_audit, language_model, mixing, packing, shingle_join, toxicity, url_filter, vector_dedup, vector_search
from clickpulse.sources.tables import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def word_tokenizer() -> str:
    """The word-wise tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def repaired_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored chat with its roles in legal order, rendered turn by turn."""
    return chat.repair_chats(read_table(spark, base_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = shingle_join.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def held_out_rows(one_in: int, remainder: int) -> Column:
    """Rows kept out of training: the checksum of the id decides; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in == remainder, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is; a fifth of the documents stays out of training."""
    docs, held_out = read_table(spark, base_dir, "documents"), held_out_rows(5, 0)
    model = toxicity.train_toxicity(docs, read_table(spark, base_dir, "labels"), held_out)
    scored = toxicity.score_toxicity(docs, model, "doc_id", held_out.alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every 50th vector."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many near copies every vector has, and which vector stands for them."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of them stays out of training."""
    docs = read_table(spark, base_dir, "documents")
    return language_model.score_documents(docs, held_out_rows(7, 2), "doc_id")


def redacted_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document before and after personal data is taken out."""
    return edit_counts.count_after_edits(read_table(spark, base_dir, "documents"), word_tokenizer(), "doc_id")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from every source, alone and in all orders."""
    return filter_audit.audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, with checksums of its ids and of the text that they give back."""
    encoded = chunk_codec.encode_texts(read_table(spark, base_dir, "documents"), word_tokenizer(), "doc_id")
    decoded = chunk_codec.decode_texts(encoded, word_tokenizer(), "doc_id", "ids")
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
