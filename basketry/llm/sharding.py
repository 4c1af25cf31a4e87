"""Dealing documents to shards by vector bin packing.

A shard should get its part of the bytes, of the tokens and of the rows at
once.  Groups of equal texts are the things to place.  Groups too small to
matter alone are gathered by hash into a fixed number of bundles; each larger
one is an item of its own.  Items go from the largest to the smallest to the
shard where the dot product of the item with what the shard can still take is
highest.  The number of items is bounded by the number of bundles, whatever
the size of the corpus, so this one step runs in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import digest
from basketry.llm.ranking import number_in_groups
from basketry.llm.tables import saved
from basketry.llm.words import word_count

MEASURES = ("size", "tokens", "rows")


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item; ``items`` has a row per item and a column per measure."""
    parts = items / np.maximum(items.sum(0), 1)
    left = np.full((shards, items.shape[1]), 1 / shards)
    placed = np.zeros(len(items), int)
    for i in np.argsort(-parts.max(1), kind="stable"):
        placed[i] = np.argmax(left @ parts[i])
        left[placed[i]] -= parts[i]
    return placed


def assign_shards(docs: DataFrame, shards: int, bundles: int = 4096,
                  id_col: str = "doc_id", text_col: str = "text", tokens_col: str | None = None) -> DataFrame:
    """One row per document: id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``.

    Equal texts share a shard, unless their group alone is more than a shard's
    part of some measure; such a group is split by id.  ``slot`` numbers a
    shard's rows from 0 without gaps.  Null texts count as empty; rows without
    an id are placed like any other.  ``tokens_col`` has the number of tokens of
    each text, such as ``n_tokens`` of ``bpe.encode_documents``; nulls count as 0.
    Without it words between white space stand for tokens, which suits only
    languages that put spaces between words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = word_count(text) if tokens_col is None else F.coalesce(F.col(tokens_col), F.lit(0)).cast("long")
    rows = saved(docs.select(F.col(id_col).alias("id"), digest(text).alias("digest"), F.crc32(text).alias("text_crc32"),
                             (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), tokens.alias("tokens")))
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    share = F.greatest(*[F.col(m) / F.lit(float(total[m] or 1)) for m in MEASURES])
    # At most 3 x bundles groups can hold more than 1 / bundles of a measure.
    large = saved(rows.groupBy("digest").agg(*sums).withColumn("share", share).where(F.col("share") > 1 / bundles)
                  .select("digest", F.when(F.col("share") > 1 / shards, F.ceil(F.col("share") * shards * 8)).otherwise(1).alias("pieces")))
    item = (F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("digest"), F.lit(bundles)).cast("string"))
            .otherwise(F.concat_ws("/", "digest", F.pmod(F.xxhash64("id"), F.col("pieces")))))
    rows = rows.join(F.broadcast(large), "digest", "left").withColumn("item", item)
    items = rows.groupBy("item").agg(*sums).orderBy("item").toPandas()
    placed = pack(items[list(MEASURES)].to_numpy(float), shards)
    spark = docs.sparkSession
    homes = spark.createDataFrame(list(zip(items["item"], map(int, placed))), "item string, shard int")
    dealt = rows.join(F.broadcast(homes), "item").select("id", "size", "text_crc32", "shard")
    return (number_in_groups(dealt, "shard", "id", "slot", cells=4096)
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` to ``path`` with one folder ``shard=N`` per shard; ids must be distinct and not null."""
    docs.join(assigned.select(id_col, "shard"), id_col).write.partitionBy("shard").parquet(path)
