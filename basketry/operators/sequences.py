"""Purchase events and the per-customer sequence tables for the models.

Invoice lines are first collapsed into purchase events, one per customer
and exact invoice instant, with partial (map-side) aggregation; all later
windows therefore run over events rather than lines.  The previous/next
event lookups run per customer and month, with a small per-month summary
supplying the neighbours across month edges, so no customer's whole
history has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import day_of_week, elapsed_days, weekend_flag
from basketry.operators.ranking import running_total
from basketry.session import saved

# Days-until value given to a customer's last event (no next purchase).
NO_NEXT_PURCHASE = 999
# A purchase within this many whole days counts as a repurchase.
REPURCHASE_HORIZON_DAYS = 30

EVENT_COLUMNS = ["CustomerID", "InvoiceDate", "InvoiceNo", "Quantity", "TotalPrice", "StockCode"]


def time_bucket(ts: str = "InvoiceDate") -> F.Column:
    """The month of an event: the unit that splits one customer's history."""
    return F.date_trunc("month", F.col(ts))


def neighbours(df: DataFrame, prev: list[str], nxt: list[str], key: str = "CustomerID",
               order: str = "InvoiceDate", bucket: F.Column | None = None) -> DataFrame:
    """Adds, per row, the previous row's ``prev`` columns and the next row's
    ``nxt`` columns within its key in ``order``, plus the key's row count and
    the row's own number.

    A key's rows are split by ``bucket`` (a month by default), so even an
    account holding a large share of all rows is spread over many window
    tasks.  The rows at the edge of a bucket take their neighbour from a
    small per-(key, bucket) summary: the last row of the previous bucket
    and the first row of the next one.  Columns: the input's, then
    ``Prev<col>`` for each ``prev``, ``Next<col>`` for each ``nxt``,
    ``KeyCount`` and ``KeyNumber``, which starts at 1.
    """
    bucket = time_bucket(order) if bucket is None else bucket
    # Both the windowed rows and the bucket summary are made from these rows.
    d = saved(df.withColumn("__b", bucket))
    w = Window.partitionBy(key, "__b").orderBy(order)
    inner = d.select(
        "*",
        F.row_number().over(w).alias("__pos"),
        F.count(F.lit(1)).over(Window.partitionBy(key, "__b")).alias("__n"),
        *[F.lag(c).over(w).alias(f"__p_{c}") for c in prev],
        *[F.lead(c).over(w).alias(f"__q_{c}") for c in nxt],
    )
    summary = d.groupBy(key, "__b").agg(
        F.max_by(F.struct(*[F.col(c) for c in prev or [order]]), order).alias("__last"),
        F.min_by(F.struct(*[F.col(c) for c in nxt or [order]]), order).alias("__first"),
        F.count(F.lit(1)).alias("__cnt"))
    wb = Window.partitionBy(key).orderBy("__b")
    summary = summary.select(
        key, "__b",
        F.lag("__last").over(wb).alias("__prev_last"),
        F.lead("__first").over(wb).alias("__next_first"),
        F.sum("__cnt").over(Window.partitionBy(key)).alias("KeyCount"),
        (F.sum("__cnt").over(wb) - F.col("__cnt")).alias("__before"),
    )
    joined = inner.join(summary, [key, "__b"])
    first, last = F.col("__pos") == 1, F.col("__pos") == F.col("__n")
    return joined.select(
        *df.columns,
        *[F.when(first, F.col("__prev_last")[c]).otherwise(F.col(f"__p_{c}")).alias(f"Prev{c}")
          for c in prev],
        *[F.when(last, F.col("__next_first")[c]).otherwise(F.col(f"__q_{c}")).alias(f"Next{c}")
          for c in nxt],
        "KeyCount", (F.col("__before") + F.col("__pos")).alias("KeyNumber"),
    )


def purchase_events(sales: DataFrame) -> DataFrame:
    """One row per customer and invoice instant; same-instant invoices merge.

    InvoiceNo is the smallest number by string order (deterministic, unlike
    "first"); StockCode becomes the count of distinct stock codes.
    """
    # The sets are per event (one customer's lines at one instant), so they
    # stay small; unlike min() over strings and two distinct counts they
    # keep the aggregation hash-based with map-side partial merging.
    return sales.groupBy("CustomerID", "InvoiceDate").agg(
        F.array_min(F.collect_set("InvoiceNo")).alias("InvoiceNo"),
        F.sum("Quantity").alias("Quantity"),
        F.sum("TotalPrice").alias("TotalPrice"),
        F.size(F.collect_set("StockCode")).cast("long").alias("StockCode"),
    )


def purchase_table(events: DataFrame, horizon: int = REPURCHASE_HORIZON_DAYS, hindsight: bool = True) -> DataFrame:
    """Events with previous-purchase features and the repurchase label.

    Each customer's first event is dropped (it has no previous purchase).
    PurchaseCount counts all of the customer's events, the first included;
    without ``hindsight``, only those up to the row's own.
    The last event gets 999 days until the next purchase and label 0.
    """
    seq = neighbours(events.select(*EVENT_COLUMNS),
                     prev=["InvoiceDate", "Quantity", "TotalPrice", "StockCode"], nxt=["InvoiceDate"])
    seq = seq.where(F.col("PrevInvoiceDate").isNotNull())
    until = F.coalesce(elapsed_days("InvoiceDate", "NextInvoiceDate"), F.lit(NO_NEXT_PURCHASE))
    dow = day_of_week("InvoiceDate")
    return seq.select(
        *EVENT_COLUMNS,
        F.col("PrevInvoiceDate").alias("PrevPurchaseDate"),
        elapsed_days("PrevInvoiceDate", "InvoiceDate").alias("DaysSincePrevPurchase"),
        F.col("PrevQuantity"),
        F.col("PrevTotalPrice"),
        F.col("PrevStockCode").alias("PrevUniqueProducts"),
        F.col("KeyCount" if hindsight else "KeyNumber").alias("PurchaseCount"),
        F.col("NextInvoiceDate").alias("NextPurchaseDate"),
        until.alias("DaysUntilNextPurchase"),
        (until <= horizon).cast("int").alias("WillPurchaseNextMonth"),
        dow.alias("DayOfWeek"),
        F.month("InvoiceDate").cast("int").alias("Month"),
        weekend_flag(dow).alias("IsWeekend"),
    )


def value_table(table: DataFrame) -> DataFrame:
    """Purchase-table rows labelled with the value of the next kept row.

    Rows with 999 or more days until the next purchase go first (a real
    gap that long is treated like a last purchase); the look-ahead then
    runs over the kept rows, and each customer's last kept row is dropped.
    """
    kept = table.where(F.col("DaysUntilNextPurchase") < NO_NEXT_PURCHASE)
    ahead = neighbours(kept, prev=[], nxt=["TotalPrice"])
    return (ahead.withColumnRenamed("NextTotalPrice", "NextPurchaseValue").drop("KeyCount", "KeyNumber")
            .where(F.col("NextPurchaseValue").isNotNull()))


def repurchase_survival(events: DataFrame) -> DataFrame:
    """How long customers stay away after their first, second and every later purchase.

    The gap after a customer's last purchase is unfinished and has lasted
    until the latest of all.  It counts among the gaps at risk for as long as
    it is known to have lasted (the Kaplan-Meier estimate).
    """
    latest = events.select(F.max("InvoiceDate")).scalar()
    gaps = neighbours(events.select("CustomerID", "InvoiceDate"), prev=[], nxt=["InvoiceDate"]).select(
        F.col("KeyNumber").alias("PurchaseNumber"), F.col("NextInvoiceDate").isNotNull().alias("Ended"),
        elapsed_days(F.col("InvoiceDate"), F.coalesce("NextInvoiceDate", latest)).alias("Days"))
    # From here on there is one row per number and length.
    counts = gaps.groupBy("PurchaseNumber", "Days").agg(F.count(F.lit(1)).alias("Gaps"), F.count_if("Ended").alias("Returned"))
    longer = Window.partitionBy("PurchaseNumber").orderBy(F.desc("Days"))
    shorter = Window.partitionBy("PurchaseNumber").orderBy("Days")
    return (counts.withColumn("AtRisk", F.sum("Gaps").over(longer)).where("Returned > 0")
            .withColumn("StillAway", F.product(1 - F.col("Returned") / F.col("AtRisk")).over(shorter))
            .select("PurchaseNumber", "Days", "AtRisk", "Returned", "StillAway"))


def repurchase_rate_by_segment(table: DataFrame, rfm: DataFrame) -> DataFrame:
    """Share of events followed by a purchase within the horizon, per segment.

    Events are first reduced to one row per customer (partial aggregation,
    so a very large account is summed in many tasks), and only then joined
    one-to-one with the customers' segments.
    """
    per_customer = table.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Events"),
        F.sum("WillPurchaseNextMonth").cast("long").alias("Repurchases"))
    joined = per_customer.join(rfm.select("CustomerID", "RFM_Segment"), "CustomerID")
    return joined.groupBy(F.col("RFM_Segment").alias("Segment")).agg(
        F.sum("Events").alias("Events"),
        F.sum("Repurchases").alias("Repurchases"),
        (F.sum("Repurchases") / F.sum("Events")).alias("Rate"),
        F.count(F.lit(1)).alias("Customers"),
    )


def request_outcomes(requests: DataFrame, events: DataFrame, horizon: int = REPURCHASE_HORIZON_DAYS) -> DataFrame:
    """What each customer bought in the ``horizon`` completed days after a scoring request.

    Null for requests without a customer, and for those whose time isn't over
    yet at the latest event.  ``events`` has one row per customer and instant.
    They are summed by day first; only the days on which a request's time
    begins and ends are looked at event by event.  A request meets the days
    between by month, so it is copied two or three times, not once a day.
    """
    latest = events.select(F.max("InvoiceDate")).scalar()
    end = F.col("RequestedAt") + F.make_dt_interval(F.lit(horizon + 1))
    known = requests.select("RequestID", "CustomerID", "RequestedAt", end.alias("EndsAt"))
    settled = F.col("CustomerID").isNotNull() & (F.col("EndsAt") <= latest)
    due, begins, ends = known.where(settled), F.to_date("RequestedAt"), F.to_date("EndsAt")
    months = due.withColumn("Month", F.explode(F.sequence(F.trunc(begins, "month"), ends, F.expr("INTERVAL 1 MONTH"))))
    edges = due.withColumn("Day", F.explode(F.array_distinct(F.array(begins, ends))))

    def summed(rows: DataFrame, *key: str) -> DataFrame:
        # All of fixed width, so that rows are added up by hash and need no sorting.
        return rows.groupBy(*key).agg(F.min("First").alias("First"), F.min_by("Value", "First").alias("Value"),
                                      F.sum("Purchases").alias("Purchases"), F.sum("Revenue").alias("Revenue"))

    price = F.col("TotalPrice")
    single = events.select("CustomerID", F.to_date("InvoiceDate").alias("Day"), F.col("InvoiceDate").alias("First"), price.alias("Value"),
                           F.lit(1).cast("long").alias("Purchases"), price.alias("Revenue"))
    daily = summed(single, "CustomerID", "Day").withColumn("Month", F.trunc("Day", "month"))
    columns = ["RequestID", "First", "Value", "Purchases", "Revenue"]
    found = months.join(daily, ["CustomerID", "Month"]).where((F.col("Day") > begins) & (F.col("Day") < ends)).select(columns).union(
        edges.join(single, ["CustomerID", "Day"]).where((F.col("First") > F.col("RequestedAt")) & (F.col("First") < F.col("EndsAt"))).select(columns))
    sums = summed(found, "RequestID")
    return known.join(sums, "RequestID", "left").select(
        "RequestID", F.when(settled, F.col("Purchases").isNotNull().cast("int")).alias("Purchased"),
        F.when(settled, F.coalesce("Purchases", F.lit(0))).alias("Purchases"), F.col("Value").alias("NextPurchaseValue"),
        F.when(settled, F.coalesce("Revenue", F.lit(0.0))).alias("Revenue"))


# --- buying sprees --------------------------------------------------------------

SPREE_GAP_DAYS = 7


def purchases_by_invoice(sales: DataFrame) -> DataFrame:
    """Items and revenue per customer, instant and invoice; sums of these rows are sums of the lines."""
    return sales.groupBy("CustomerID", "InvoiceDate", "InvoiceNo").agg(F.sum("Quantity").alias("Items"), F.sum("TotalPrice").alias("Revenue"))


def buying_sprees(purchases: DataFrame, gap_days: int = SPREE_GAP_DAYS) -> DataFrame:
    """Longest runs of a customer's purchases in which each comes less than ``gap_days`` after the one before.

    ``purchases`` are rows of :func:`purchases_by_invoice`.  An invoice counts
    once in each spree that has a part of it.
    """
    instants = neighbours(purchases.select("CustomerID", "InvoiceDate").distinct(), prev=["InvoiceDate"], nxt=[])
    goes_on = F.coalesce(F.col("InvoiceDate") < F.col("PrevInvoiceDate") + F.make_dt_interval(F.lit(gap_days)), F.lit(False))
    numbered = running_total(instants.select("CustomerID", "InvoiceDate", (~goes_on).cast("long").alias("Starts")), ["CustomerID"],
                             [F.col("InvoiceDate")], "Spree", F.col("Starts"))
    return purchases.join(numbered, ["CustomerID", "InvoiceDate"]).groupBy("CustomerID", "Spree").agg(
        F.min("InvoiceDate").alias("StartedAt"), F.max("InvoiceDate").alias("EndedAt"), F.count_distinct("InvoiceNo").alias("Invoices"),
        F.sum("Items").alias("Items"), F.sum("Revenue").alias("Revenue")).drop("Spree")
