"""Per-customer features and headline customer figures.

Everything here groups sales by ``CustomerID``.  Aggregation is partial on
the map side, and the two exact distinct counts shuffle on (customer,
value) first, so one very large account is spread over many tasks rather
than landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.calendar import elapsed_days

FEATURE_COLUMNS = [
    "CustomerID", "Recency", "Frequency", "Monetary", "TotalItems",
    "UniqueProducts", "AvgPurchaseValue", "AvgItemsPerPurchase",
]


def snapshot_date(sales: DataFrame) -> DataFrame:
    """The reference instant for recency: latest sale time, no day added."""
    return sales.agg(F.max("InvoiceDate").alias("SnapshotDate"))


def _finish_features(per_customer: DataFrame, sales: DataFrame) -> DataFrame:
    # The snapshot is a scalar subquery: a second scan of the sales that
    # reads few columns and shuffles one value per task.
    snapshot = sales.select(F.max("InvoiceDate")).scalar()
    return per_customer.select(
        "CustomerID",
        elapsed_days(F.col("LastPurchase"), snapshot).alias("Recency"),
        "Frequency", "Monetary", "TotalItems", "UniqueProducts",
        (F.col("Monetary") / F.col("Frequency")).alias("AvgPurchaseValue"),
        (F.col("TotalItems") / F.col("Frequency")).alias("AvgItemsPerPurchase"),
    )


def customer_features(sales: DataFrame) -> DataFrame:
    """Recency, frequency, spend, items and product breadth per customer.

    Recency is completed 24-hour periods from the customer's last sale to
    the snapshot; Frequency counts distinct invoices; UniqueProducts counts
    distinct stock codes as exact text.  Repeated lines count every time in
    the sums and once in the distinct counts.
    """
    per_customer = sales.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchase"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum("TotalPrice").alias("Monetary"),
        F.sum("Quantity").alias("TotalItems"),
        F.count_distinct("StockCode").alias("UniqueProducts"),
    )
    return _finish_features(per_customer, sales)


def _approx_distinct(column: str) -> F.Column:
    return F.greatest(F.lit(1).cast("long"), F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(12))))


def approx_customer_features(sales: DataFrame) -> DataFrame:
    """Customer features with sketched distinct counts.

    Avoids the distinct-count shuffle for very large inputs: each task keeps
    a sketch per customer, which is small and near exact for few values.  Recency, Monetary and TotalItems stay
    exact; the averages divide by the returned Frequency.
    """
    per_customer = sales.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchase"),
        _approx_distinct("InvoiceNo").alias("Frequency"),
        F.sum("TotalPrice").alias("Monetary"),
        F.sum("Quantity").alias("TotalItems"),
        _approx_distinct("StockCode").alias("UniqueProducts"),
    )
    return _finish_features(per_customer, sales)


def overview_kpis(features: DataFrame) -> DataFrame:
    """Number of customers, mean spend and mean number of invoices."""
    return features.agg(
        F.count(F.lit(1)).alias("Customers"),
        F.avg("Monetary").alias("AvgMonetary"),
        F.avg("Frequency").alias("AvgFrequency"),
    )


def approx_monthly_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate active customers and invoices per month, exact revenue."""
    return sales.groupBy("Year", "Month").agg(
        F.approx_count_distinct("CustomerID", rsd).alias("Customers"),
        F.approx_count_distinct("InvoiceNo", rsd).alias("Invoices"),
        F.sum("TotalPrice").alias("Revenue"),
    )
