"""Weekly demand per product: smoothed levels, and the season where it is known.

A week without sales counts as zero, so weighted means need only the weeks with
sales: their sums are divided by the weights of all weeks since the first sale,
which have a closed form.  No series is ever filled up or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON_WEEKS = 52
#: A week counts this much less than the one after it, and a season than the next.
WEEK_WEIGHT, SEASON_WEIGHT = 0.9, 0.6


def weekly_items(sales: DataFrame) -> DataFrame:
    """Items sold per stock code and week, named by its Monday, in complete weeks only."""
    latest = sales.select(F.to_date(F.max("InvoiceDate"))).scalar()
    weeks = sales.groupBy("StockCode", F.to_date(F.date_trunc("week", "InvoiceDate")).alias("WeekStart")).agg(F.sum("Quantity").alias("Items"))
    return weeks.where(F.date_add("WeekStart", 6) <= latest)


def _weights(weight: float, count: Column) -> Column:
    """1 + weight + weight ** 2 ... with ``count`` terms."""
    return (1 - F.pow(F.lit(weight), count)) / (1 - weight)


def forecast_weeks(weeks: DataFrame, last: Column, ahead: int = 13) -> DataFrame:
    """Expected items per stock code in each of the ``ahead`` weeks after the week ``last``.

    With two whole seasons behind it a product is expected to sell what it
    sold in the same weeks of earlier seasons; otherwise, what it sold lately.
    In both, later weeks weigh more.
    """
    age = F.floor(F.date_diff(last, "WeekStart") / 7)
    known = weeks.where(F.col("WeekStart") <= last).withColumn("Age", age)
    seasonal = [F.sum(F.when((F.col("Age") + h) % SEASON_WEEKS == 0, F.col("Items") * F.pow(F.lit(SEASON_WEIGHT), (F.col("Age") + h) / SEASON_WEEKS - 1)))
                for h in range(1, ahead + 1)]
    sums = known.groupBy("StockCode").agg(
        (F.max("Age") + 1).alias("Weeks"), F.sum(F.col("Items") * F.pow(F.lit(WEEK_WEIGHT), F.col("Age"))).alias("Recent"), F.array(*seasonal).alias("Seasons"))
    rows = sums.select("StockCode", "Weeks", "Recent", F.posexplode("Seasons").alias("At", "Season"))
    seasons = F.floor((F.col("Weeks") + F.col("At")) / SEASON_WEEKS)
    expected = F.when(F.col("Weeks") >= 2 * SEASON_WEEKS, F.coalesce("Season", F.lit(0.0)) / _weights(SEASON_WEIGHT, seasons)).otherwise(
        F.col("Recent") / _weights(WEEK_WEIGHT, F.col("Weeks")))
    return rows.select("StockCode", F.date_add(last, (F.col("At") + 1) * 7).alias("WeekStart"), expected.alias("Items"))


def forecast_error(weeks: DataFrame, last: Column, ahead: int = 13) -> DataFrame:
    """How far forecasts of the latest ``ahead`` weeks, made before them, were off.

    ``AbsoluteError`` is the mean over products and weeks, ``Share`` its sum
    as a share of all items sold.  Products that are new in these weeks have
    no forecast and are left out.
    """
    forecast = forecast_weeks(weeks, F.date_sub(last, 7 * ahead), ahead).withColumnRenamed("Items", "Expected")
    off = F.abs(F.col("Expected") - F.coalesce("Items", F.lit(0)))
    return forecast.join(weeks, ["StockCode", "WeekStart"], "left").agg(
        F.count(F.lit(1)).alias("Forecasts"), F.avg(off).alias("AbsoluteError"), F.try_divide(F.sum(off), F.sum("Items")).alias("Share"))
