"""Declared schemas of the input and derived tables."""

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The eight columns every invoice line carries, in source order.
SOURCE_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country",
]

INVOICE_LINES = _struct(
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", LongType()),
    ("InvoiceDate", TimestampNTZType()),
    ("UnitPrice", DoubleType()),
    ("CustomerID", LongType()),
    ("Country", StringType()),
    ("LoadedAt", TimestampNTZType()),
)

EXPORT_LINES = _struct(
    ("FileName", StringType()),
    ("LineNo", LongType()),
    ("Line", StringType()),
)

SCORING_REQUESTS = _struct(
    ("RequestID", LongType()),
    ("CustomerID", LongType()),
    ("RequestedAt", TimestampNTZType()),
    ("DaysSincePrevPurchase", LongType()),
    ("PrevQuantity", LongType()),
    ("PrevTotalPrice", DoubleType()),
    ("PrevUniqueProducts", LongType()),
    ("PurchaseCount", LongType()),
    ("DayName", StringType()),
    ("MonthName", StringType()),
)

CAMPAIGNS = _struct(
    ("CampaignID", StringType()),
    ("Cluster", IntegerType()),
    ("CampaignCost", DoubleType()),
    ("ConversionRatePct", DoubleType()),
    ("CustomersReached", LongType()),
)

SALES = _struct(
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", LongType()),
    ("InvoiceDate", TimestampNTZType()),
    ("UnitPrice", DoubleType()),
    ("CustomerID", LongType()),
    ("Country", StringType()),
    ("Year", IntegerType()),
    ("Month", IntegerType()),
    ("Day", IntegerType()),
    ("DayOfWeek", IntegerType()),
    ("Hour", IntegerType()),
    ("TotalPrice", DoubleType()),
    ("IsReturn", IntegerType()),
)

CUSTOMER_FEATURES = _struct(
    ("CustomerID", LongType()),
    ("Recency", LongType()),
    ("Frequency", LongType()),
    ("Monetary", DoubleType()),
    ("TotalItems", LongType()),
    ("UniqueProducts", LongType()),
    ("AvgPurchaseValue", DoubleType()),
    ("AvgItemsPerPurchase", DoubleType()),
)

# The seven clustering features, in model order.
CLUSTER_FEATURES = [
    "Recency", "Frequency", "Monetary", "AvgPurchaseValue", "TotalItems",
    "UniqueProducts", "AvgItemsPerPurchase",
]

# The eight purchase-prediction features, in model order.
PURCHASE_FEATURES = [
    "DaysSincePrevPurchase", "PrevQuantity", "PrevTotalPrice",
    "PrevUniqueProducts", "PurchaseCount", "DayOfWeek", "Month", "IsWeekend",
]


_SIMPLE_TYPES = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType(),
}


def simple_schema(text: str) -> StructType:
    """``"a bigint, b string"`` as a StructType, without a running session."""
    from pyspark.sql.types import DateType

    types = {**_SIMPLE_TYPES, "date": DateType()}
    fields = []
    for part in text.split(","):
        name, dtype = part.split()
        fields.append(StructField(name, types[dtype], True))
    return StructType(fields)
