"""The operators applied to the tables of a data folder, with production settings.

Each function takes a session and the folder and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    bpe, collocations, exact_dedup, host_reputation, language, mixing, quality, sharding, simhash, vector_codes, vector_search,
)
from basketry.llm.tables import read

SHINGLE_WORDS, MAX_BITS = 3, 2
SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES = (3, 1, 2), 1.5, 2
SHARDS = 8
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def tokenizer_file() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and component of near duplicates of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of what they decode to."""
    encoded = bpe.encode_documents(read(spark, data_dir, "documents"), tokenizer_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(read(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document; shards are near equal in bytes."""
    dealt = sharding.assign_shards(read(spark, data_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row that stays of every group of equal texts, for every document."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out fold."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~quality.in_fold("doc_id")))
    scored = docs.select("doc_id", quality.in_fold("doc_id").alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), vector_search.integer_vectors(F.col("embedding"), 256).alias("vector"))
    return vector_search.top_inner_products(vectors, F.col("id") % 50 == 0, 5)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's reputation."""
    return host_reputation.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", quality.in_fold("doc_id", 4, 2).alias("held_out"))
    model = language.fit_languages(docs.where("not held_out"))
    return language.identify_languages(docs.drop("lang"), model)


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in each language of the documents."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as 16 bytes, with the squared error of its code and of all codes of its label."""
    table = read(spark, data_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), "label", vector_search.integer_vectors(F.col("embedding"), 256).alias("vector"))
    coded, codebooks = vector_codes.compress_vectors(vectors)
    return coded.select(F.col("id").alias("vec_id"), "label", "code", "error", "label_error",
                        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))
