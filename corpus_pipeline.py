"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
with the columns of the ``documents`` table; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from basketry.llm.tables import read
from basketry.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(docs, read(spark, data_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_COPIES)
    return mixing.repeat_documents(docs, mixed)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, queries.tokenizer_file()).select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each one's result as Parquet in the shared folder."""
    out = work_dir(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
