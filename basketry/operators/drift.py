"""How far the values that a model is asked about have moved from those it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import running_total
from basketry.schemas import PURCHASE_FEATURES
from basketry.session import saved


def _values(rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """How often each value of each feature occurs; null and NaN are left out.  Prices are compared in whole cents."""
    columns = [(F.round(F.col(c), 2) if c == "PrevTotalPrice" else F.col(c)).cast("double").alias(c) for c in features]
    long = rows.select(*keys, *columns).unpivot(keys, features, "Feature", "Value")
    return long.where(F.col("Value").isNotNull() & ~F.isnan("Value")).groupBy(*keys, "Feature", "Value").agg(F.count(F.lit(1)).alias("Rows"))


def monthly_drift(requests: DataFrame, training: DataFrame, features: list[str] = PURCHASE_FEATURES) -> DataFrame:
    """Greatest difference between the distributions of training and request values, per month and feature.

    ``requests`` has ``RequestedAt`` and the features.  Between two request
    values only the training share moves, so it is enough to compare the
    shares at each request value and just below it.
    """
    month = [F.year("RequestedAt").cast("int").alias("RequestYear"), F.month("RequestedAt").cast("int").alias("RequestMonth")]
    keys = ["RequestYear", "RequestMonth"]
    asked = requests.select(*month, *features)
    values = saved(_values(asked, keys, features))
    known = _values(training, [], features).select("Feature", "Value", "Rows").unionByName(
        values.select("Feature", "Value", F.lit(0).cast("long").alias("Rows"))).groupBy("Feature", "Value").agg(F.sum("Rows").alias("Known"))
    known = running_total(known, ["Feature"], [F.col("Value")], "KnownTo", F.col("Known"), "AllKnown")
    seen = running_total(values, [*keys, "Feature"], [F.col("Value")], "SeenTo", F.col("Rows"), "AllSeen").join(known, ["Feature", "Value"])
    gaps = [F.abs(F.try_divide(F.col("KnownTo") - below * F.col("Known"), "AllKnown") - (F.col("SeenTo") - below * F.col("Rows")) / F.col("AllSeen"))
            for below in (0, 1)]
    distances = seen.groupBy(*keys, "Feature").agg(F.max(F.greatest(*gaps)).alias("Distance"))
    missing = [F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in features]
    counts = asked.groupBy(*keys).agg(F.count(F.lit(1)).alias("Requests"), *missing).unpivot([*keys, "Requests"], features, "Feature", "Missing")
    return counts.join(distances, [*keys, "Feature"], "left").select(*keys, "Feature", "Requests", "Missing", "Distance")
