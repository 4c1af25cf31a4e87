"""Which sale every returned item came from.

Items of one customer and product are taken back in the order in which they
were sold.  What has been taken back is therefore always the first part of what
was sold, and both sales and returns cut that line of items into stretches.
Laying one set of cuts over the other gives the matches, without comparing
returns with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators import cleaning

_ITEM = ["CustomerID", "StockCode"]


def returned_items(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales and returns per customer and product, with their stretch of the items sold.

    ``From`` and ``To`` number the items in order of sale.  A return takes at
    most what had been sold by then and not yet been taken back.
    """
    back = lines.where(cleaning.is_complete() & (F.col("UnitPrice") > 0) & cleaning.is_return() & (F.col("Quantity") != 0))
    moves = sales.groupBy(*_ITEM, "InvoiceDate", "InvoiceNo", "UnitPrice").agg(F.sum("Quantity").alias("Items")).withColumn("Back", F.lit(False)).unionByName(
        back.groupBy(*_ITEM, "InvoiceDate", "InvoiceNo").agg(F.sum(F.abs("Quantity")).alias("Items"))
        .withColumns({"UnitPrice": F.lit(None).cast("double"), "Back": F.lit(True)}))
    order = Window.partitionBy(*_ITEM).orderBy("InvoiceDate", "Back", "InvoiceNo", "UnitPrice")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    moves = moves.withColumns({"Sold": F.sum(F.when(~F.col("Back"), F.col("Items")).otherwise(0)).over(so_far),
                               "Returned": F.sum(F.when(F.col("Back"), F.col("Items")).otherwise(0)).over(so_far)})
    # Where returns outran sales, the excess found nothing and never will.
    short = F.min(F.when(F.col("Back"), F.col("Sold") - F.col("Returned")))
    lacking = [F.least(F.lit(0), F.coalesce(short.over(order.rowsBetween(Window.unboundedPreceding, end)), F.lit(0))) for end in (-1, 0)]
    start = F.when(F.col("Back"), F.col("Returned") - F.col("Items") + lacking[0]).otherwise(F.col("Sold") - F.col("Items"))
    end = F.when(F.col("Back"), F.col("Returned") + lacking[1]).otherwise(F.col("Sold"))
    return moves.select(*_ITEM, "InvoiceNo", "InvoiceDate", "UnitPrice", "Items", "Back", start.alias("From"), end.alias("To"))


def match_returns(moves: DataFrame) -> DataFrame:
    """Items, and their value at the price of sale, per returning and selling invoice."""
    taken = F.max(F.when(F.col("Back"), F.col("To"))).over(Window.partitionBy(*_ITEM))
    cuts = moves.withColumn("Taken", taken).where((F.col("From") < F.col("To")) & (F.col("From") < F.col("Taken")))
    order = Window.partitionBy(*_ITEM).orderBy("From", "Back")
    stretches = cuts.select(
        *_ITEM, F.last(F.when(F.col("Back"), F.col("InvoiceNo")), True).over(order).alias("ReturnInvoiceNo"),
        F.last(F.when(~F.col("Back"), F.struct("InvoiceNo", "UnitPrice")), True).over(order).alias("Sale"),
        (F.coalesce(F.lead("From").over(order), "Taken") - F.col("From")).alias("Items")).where("Items > 0")
    return stretches.groupBy(*_ITEM, "ReturnInvoiceNo", F.col("Sale.InvoiceNo").alias("SaleInvoiceNo")).agg(
        F.sum("Items").alias("Items"), F.sum(F.col("Items") * F.col("Sale.UnitPrice")).alias("Value"))


def unmatched_returns(moves: DataFrame) -> DataFrame:
    """Returned items that no earlier sale accounts for."""
    left = F.col("Items") - (F.col("To") - F.col("From"))
    return moves.where(F.col("Back") & (left > 0)).select(*_ITEM, "InvoiceNo", "InvoiceDate", left.alias("Items"))
