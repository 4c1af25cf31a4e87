"""Exact duplicates, with the most frequent texts taken out before the shuffle.

Documents are compared by the SHA-256 of their text.  A Misra-Gries pass over
the digests names every digest that holds more than a given share of the rows
(and some that do not); an exact count verifies them.  There are at most
1 / share winners, so they are broadcast and their copies are settled where
they lie.  The remaining digests, none of them large, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import saved

#: Digests above this share of all rows count as frequent.
FREQUENT_SHARE = 1 / 1024


def digest(text: Column) -> Column:
    """SHA-256 of a text as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def frequent_digests(rows: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Digests on more than ``share`` of the rows, at most 1 / ``share`` of them.

    ``rows`` has ``digest``, ``id`` and a distinct ``row``.  Returns ``digest``,
    exact ``group_size`` and ``keep``, the (id, row) of the largest id.
    """
    least = rows.count() * share
    named = rows.stat.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    return saved(rows.join(F.broadcast(named), "digest").groupBy("digest")
                 .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("keep"))
                 .where(F.col("group_size") > least))


def _digested(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return saved(docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"))
                 .withColumn("row", F.monotonically_increasing_id()))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays, and exactly one row of a
    group is ``kept``: where rows repeat that id, any one of them, and where no
    row has an id, any row (``keep_id`` is then null).  A null text equals an
    empty one.  Other columns are ignored.  ``frequent_share`` only decides
    which copies are settled without a shuffle.
    """
    rows = _digested(docs, id_col, text_col)
    frequent = F.broadcast(frequent_digests(rows, frequent_share))
    settled = rows.join(frequent, "digest").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    group = Window.partitionBy("digest")
    ordered = group.orderBy(F.col("id").desc_nulls_last(), "row")
    shuffled = rows.join(frequent, "digest", "left_anti").select(
        "id", F.first("id").over(ordered).alias("keep_id"), F.count(F.lit(1)).over(group).alias("group_size"),
        (F.row_number().over(ordered) == 1).alias("kept"), "digest")
    return settled.unionByName(shuffled).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``docs`` with one row per text, all columns as they are.

    The row with the largest id stays, as in :func:`exact_duplicates`.
    Copies of frequent texts are removed before anything is shuffled.
    """
    frequent = (frequent_digests(_digested(docs, id_col, text_col), frequent_share)
                .select("digest", F.col("keep.id").alias("keep"), F.lit(True).alias("frequent")))
    rest = (docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"))
            .join(F.broadcast(frequent), "digest", "left")
            .where(F.col("frequent").isNull() | F.col("id").eqNullSafe(F.col("keep"))))
    best = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return rest.withColumn("place", F.row_number().over(best)).where("place = 1").select("doc.*")
