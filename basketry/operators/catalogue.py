"""One readable name for every stock code, from all texts keyed for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import saved

#: Texts agree if so many single-character changes turn one into the other.
MOST_EDITS = 2
# For a text longer by ``more``: which third of the shorter text it may share, and how far that third may have moved.
_SHARED_THIRDS = [(more, third, moved) for more in (0, 1, 2) for third in (0, 1, 2) for moved in (-1, 0, 1, 2)
                  if abs(moved) <= third and abs(moved - more) <= 2 - third]


def tidy_text(text: Column) -> Column:
    """Lower case, without white space at the ends and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _third(length: Column, third: int, moved: int = 0) -> Column:
    """Hash of the ``third`` third that a text of that length has, taken ``moved`` characters further on."""
    start, end = (F.floor(length * k / 3).cast("int") for k in (third, third + 1))
    return F.xxhash64(length, F.lit(third), F.substring(F.col("Text"), start + 1 + moved, end - start))


def similar_texts(texts: DataFrame, group: str) -> DataFrame:
    """``A`` and ``B``: every two different texts of a group within two edits, once.

    Two edits leave one third of the shorter text unharmed, so only texts that
    share a third at about the same place are compared.  ``texts`` has one row
    per group and ``Text``.
    """
    held = texts.select(group, F.col("Text").alias("A"), F.length("Text").alias("Length"), F.explode(
        F.array(*[_third(F.length("Text"), t) for t in range(3)])).alias("Key"))
    probes = F.array(*[F.struct(F.lit(more).alias("More"), _third(F.length("Text") - more, third, moved).alias("Key"))
                       for more, third, moved in _SHARED_THIRDS])
    asked = texts.select(group, F.col("Text").alias("B"), F.explode(probes).alias("Probe")).select(
        group, "B", "Probe.*", (F.length("B") - F.col("Probe.More")).alias("Length")).where("Length >= 0")
    pairs = held.join(asked, [group, "Length", "Key"]).where("More > 0 OR A < B").select(group, "A", "B").distinct()
    return pairs.where(F.levenshtein("A", "B", MOST_EDITS) >= 0)


def stock_code_names(lines: DataFrame) -> DataFrame:
    """The name with most support per stock code, its lines, that support and the number of texts.

    A text's support is the number of the code's lines whose text agrees with
    it, so typing errors speak for the name they were meant to be.  Ties go to
    the text with more lines of its own, then to the first in code-point order.
    Lines without a text don't count.
    """
    texts = saved(lines.select("StockCode", tidy_text(F.col("Description")).alias("Text")).where("StockCode IS NOT NULL AND Text != ''")
                  .groupBy("StockCode", "Text").agg(F.count(F.lit(1)).alias("Own")))
    pairs = saved(similar_texts(texts.select("StockCode", "Text"), "StockCode"))
    votes = [pairs.select("StockCode", F.col(a).alias("Text"), F.col(b).alias("Other")) for a, b in ("AB", "BA")]
    others = (votes[0].union(votes[1]).join(texts.select("StockCode", F.col("Text").alias("Other"), "Own"), ["StockCode", "Other"])
              .groupBy("StockCode", "Text").agg(F.sum("Own").alias("Others")))
    support = F.col("Own") + F.coalesce("Others", F.lit(0))
    best = F.min(F.struct((-support).alias("Support"), (-F.col("Own")).alias("Own"), "Text"))
    return texts.join(others, ["StockCode", "Text"], "left").groupBy("StockCode").agg(
        best.alias("Best"), F.sum("Own").alias("Lines"), F.count(F.lit(1)).alias("Texts")).select(
        "StockCode", F.col("Best.Text").alias("Name"), "Lines", (-F.col("Best.Support")).alias("Support"), "Texts")
