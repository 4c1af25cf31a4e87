"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all document rates that
reach it, entropy balancing takes those closest to one copy per document in
relative entropy.  The convex dual has one multiplier per source, and the
rates are exponentially tilted: exp(multiplier x length), up to the largest
number of copies allowed.  Newton steps for all sources run together as sums
over a table of (source, length) counts, which is small beside the corpus.

Rates then become whole copies.  Within a source, lengths are settled from the
longest to the shortest and each takes up the rounding error of those before,
so the words taken end within about one short document of the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ranking import number_in_groups, number_sorted
from basketry.llm.tables import saved
from basketry.llm.words import word_count

#: Newton steps that are planned as one job, and at most so many jobs.
STEPS, JOBS = 6, 8


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` of all words by them.  A target stops at ``most`` times its
    source's size; the excess is split again among the others.
    """
    weighted = saved(number_sorted(sources, "source", "place").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))))
    limit = F.col("source_size") * most
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    level, capped = 0.0, -1
    while True:  # raise the level until the sources at their limit stay the same
        full = limit <= F.col("weight") * level
        n, held, free = weighted.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not free:
            break
        level, capped = max(0.0, total - (held or 0.0)) / free, n
    return weighted.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def _newton_step(lengths: DataFrame, state: DataFrame, most: float) -> DataFrame:
    """One safeguarded Newton step on the logarithm of each source's words."""
    words = F.col("rows") * F.col("size") * F.least(F.lit(most), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("x"))))
    moving = F.col("tilt") * F.col("x") < float(np.log(most))
    sums = lengths.join(state, "place").groupBy("place", "target", "tilt", "low", "high").agg(
        F.sum(words).alias("got"), F.sum(F.when(moving, words * F.col("x")).otherwise(0.0)).alias("slope"))
    below = F.col("got") < F.col("target")
    sums = sums.withColumns({"low": F.when(below, F.col("tilt")).otherwise(F.col("low")),
                             "high": F.when(below, F.col("high")).otherwise(F.col("tilt"))})
    step = F.col("tilt") + (F.log("target") - F.log("got")) * F.try_divide("got", "slope")
    between = (F.when(F.col("high").isNull(), 2 * F.abs("low") + 1).when(F.col("low").isNull(), -2 * F.abs("high") - 1)
               .otherwise((F.col("low") + F.col("high")) / 2))
    inside = (step > F.coalesce("low", F.lit(-np.inf))) & (step < F.coalesce("high", F.lit(np.inf)))
    near = F.abs(F.col("got") - F.col("target")) <= 1e-6 * F.col("target")
    return sums.select("place", "target", F.when(near, F.col("tilt")).when(inside, step).otherwise(between).alias("tilt"),
                       "low", "high", near.alias("near"))


def tilts(lengths: DataFrame, most: float) -> DataFrame:
    """The multiplier ``tilt`` of each source (``place``) whose target lies below its limit."""
    state = saved(lengths.where(F.col("target") < F.col("source_size") * most * (1 - 1e-9)).where("target > 0")
                  .groupBy("place", "target").agg(F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
                                                  F.lit(None).cast("double").alias("high"), F.lit(False).alias("near")))
    for _ in range(JOBS):
        for _ in range(STEPS):
            state = _newton_step(lengths.drop("target"), state.drop("near"), most)
        state = saved(state)
        if not state.where(~F.col("near")).head(1):
            break
    return state.select("place", "tilt")


def _whole_copies(most: float):
    """Copies of each length of one source, carrying the rounding error from long to short."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        copies, carry = [], float(rows["target"].iloc[0] - (rows["rate"] * rows["rows"] * rows["size"]).sum())
        for size, count, rate in zip(rows["size"], rows["rows"], rows["rate"]):
            wanted = rate * count
            n = int(min(int(most) * count, max(0, round(wanted + carry / size)))) if size else int(count)
            carry += (wanted - n) * size
            copies.append(n)
        return pd.DataFrame({"place": rows["place"], "size": rows["size"], "copies": copies})
    return settle


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the document's number of words, ``target`` its source's words
    in the mix, ``copies`` (0 to ``most``) how often the mix takes it.  See
    :func:`source_targets` for ``weights`` and ``share``.  Null sources are one
    source; documents without words stay once.  Which documents of one length
    get a further copy follows from a hash of their ids, so reruns agree.  The
    table of lengths has a row per source and distinct document length.
    """
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")))
    lengths = saved(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("rows")))
    sources = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                                           F.sum(F.col("size") * F.col("size") * F.col("rows")).alias("squares")),
                             weights, share, most)
    lengths = saved(lengths.join(sources.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
                    .withColumn("x", F.coalesce(F.try_divide(F.col("size") * F.col("source_size"), "squares"), F.lit(0.0)))
                    .drop("_of", "squares"))
    rate = (F.when(F.col("tilt").isNotNull(), F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("x")))))
            .when(F.col("target") > 0, F.lit(float(most))).otherwise(0.0))
    rated = lengths.join(tilts(lengths, most), "place", "left").withColumn("rate", rate)
    copies = (rated.select("place", "size", "rows", "target", "rate").groupBy("place")
              .applyInPandas(_whole_copies(most), "place long, size long, copies long"))
    buckets = saved(lengths.join(copies, ["place", "size"]).withColumn("bucket", F.monotonically_increasing_id()))
    placed = sized.join(buckets.select(F.col("source").alias("_of"), F.col("size").alias("_size"), "rows", "source_size",
                                       "target", F.col("copies").alias("_all"), "bucket"),
                        F.col("source").eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_size")))
    extra = F.col("_turn") < F.col("_all") % F.col("rows")
    return (number_in_groups(placed, "bucket", "id", "_turn", cells=64)
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                    (F.floor(F.col("_all") / F.col("rows")) + extra.cast("int")).cast("int").alias("copies")))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as ``mixed`` says, columns as they are.

    Rows that share an id, or have none, all get that id's largest number of copies.
    """
    times = mixed.groupBy(F.col(id_col).alias("of")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    return (rows.join(times, F.col("id").eqNullSafe(F.col("of")))
            .select("doc", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("doc.*"))
