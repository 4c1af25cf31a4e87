"""Retention, returns and product pairs over the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import cleaning


def churn_cohorts(sales: DataFrame, gaps: tuple[int, ...] = (3, 6, 9)) -> DataFrame:
    """Share of each month's new customers that buy again exactly 3, 6 and 9 months later.

    A share is null until sales exist after the month it looks at.
    """
    month = F.year("InvoiceDate") * 12 + F.month("InvoiceDate") - 1
    # A customer's set holds months, so it stays small however many lines there are.
    active = sales.groupBy("CustomerID").agg(F.min(month).alias("First"), F.collect_set(month).alias("Months"))
    latest = sales.select(F.max(month)).scalar()
    shares = [F.when(latest > F.col("First") + g, F.avg(F.array_contains("Months", F.col("First") + g).cast("int"))).alias(f"Retained{g}")
              for g in gaps]
    return active.groupBy("First").agg(F.count(F.lit(1)).alias("Customers"), *shares).select(
        F.floor(F.col("First") / 12).cast("int").alias("Year"), (F.col("First") % 12 + 1).cast("int").alias("Month"),
        "Customers", *[f"Retained{g}" for g in gaps])


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Items sold and returned per stock code, and the rate between them.

    Returned items are on invoices marked as returns, whatever the sign of
    their quantity.  The rate is null for a code that was never sold.
    """
    marked, quantity = cleaning.is_return(), F.col("Quantity")
    known = lines.where(cleaning.is_complete() & (F.col("UnitPrice") > 0) & (marked & (quantity != 0) | ~marked & (quantity > 0)))
    sums = known.groupBy("StockCode").agg(
        F.sum(F.when(marked, 0).otherwise(quantity)).alias("SoldItems"),
        F.sum(F.when(marked, F.abs(quantity)).otherwise(0)).alias("ReturnedItems"))
    return sums.withColumn("ReturnRate", F.try_divide("ReturnedItems", "SoldItems"))


def product_affinity(sales: DataFrame) -> DataFrame:
    """Pairs of stock codes that share an invoice more often than chance, per country.

    Codes are paired within an invoice, whose distinct codes are few; the
    counts of pairs and of single codes are summed before they are joined.
    """
    held = sales.select("Country", "InvoiceNo", "StockCode").distinct()
    invoices = held.groupBy("Country").agg(F.count_distinct("InvoiceNo").alias("N"))
    single = held.groupBy("Country", "StockCode").agg(F.count(F.lit(1)).alias("Invoices"))
    left, right = (held.withColumnRenamed("StockCode", f"StockCode{s}") for s in "AB")
    pairs = (left.join(right, ["Country", "InvoiceNo"]).where("StockCodeA < StockCodeB")
             .groupBy("Country", "StockCodeA", "StockCodeB").agg(F.count(F.lit(1)).alias("Together")))
    for s in "AB":
        pairs = pairs.join(single.select("Country", F.col("StockCode").alias(f"StockCode{s}"), F.col("Invoices").alias(f"Invoices{s}")),
                           ["Country", f"StockCode{s}"])
    seen, chance = F.col("Together") * F.col("N"), F.col("InvoicesA") * F.col("InvoicesB")
    return pairs.join(invoices, "Country").where(seen > chance).select(
        "Country", "StockCodeA", "StockCodeB", "Together", "InvoicesA", "InvoicesB", (seen / chance).alias("Lift"))
