"""Cleaning invoice lines into sales and returns, plus load checks.

Rules, in order:

1. drop a line if any of the eight source columns is null or the unit
   price is NaN (NaN compares greater than everything in Spark, so it has
   to go before the price test);
2. keep lines with a positive quantity and a positive unit price;
3. an invoice number starting with an upper-case ``C`` marks a return,
   everything else is a sale.

Because rule 2 runs before rule 3, ordinary cancellations (negative
quantities) are dropped rather than reported as returns.  Repeated lines
are kept: the source has no row key, so two equal lines are two sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.calendar import calendar_parts
from basketry.schemas import SOURCE_COLUMNS

RETURN_PREFIX = "C"


def is_complete() -> Column:
    """True when no source column is null and the unit price is a number."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SOURCE_COLUMNS])
    return present & ~F.isnan("UnitPrice")


def is_positive() -> Column:
    """True for a positive quantity at a positive unit price."""
    return (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def is_return(prefix: str = RETURN_PREFIX) -> Column:
    """Case-sensitive test of the invoice-number prefix."""
    return F.startswith(F.col("InvoiceNo").cast("string"), F.lit(prefix))


def _with_line_columns(lines: DataFrame, prefix: str) -> DataFrame:
    parts = calendar_parts("InvoiceDate")
    return lines.select(
        *SOURCE_COLUMNS,
        *[expr.alias(name) for name, expr in parts.items()],
        (F.col("Quantity").cast("double") * F.col("UnitPrice")).alias("TotalPrice"),
        is_return(prefix).cast("int").alias("IsReturn"),
    )


def positive_lines(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Complete, positive lines with calendar parts, totals and return flag."""
    kept = lines.where(is_complete() & is_positive())
    return _with_line_columns(kept, prefix)


def clean_sales(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """The sales table: cleaned lines that are not returns."""
    return positive_lines(lines, prefix).where(F.col("IsReturn") == 0)


def split_returns(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """The returns table: cleaned lines whose invoice marks a return."""
    return positive_lines(lines, prefix).where(F.col("IsReturn") == 1)


def clean_and_split(lines: DataFrame, prefix: str = RETURN_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Both outputs of cleaning from one parent plan."""
    cleaned = positive_lines(lines, prefix)
    return (cleaned.where(F.col("IsReturn") == 0),
            cleaned.where(F.col("IsReturn") == 1))


def cleaning_audit(lines: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Row counts through each cleaning step, in one scan.

    Laws: SalesRows + ReturnRows = Positive <= Complete <= InputRows.
    """
    complete = is_complete()
    positive = complete & is_positive()
    ret = is_return(prefix)
    sale = positive & ~ret
    return lines.agg(
        F.count(F.lit(1)).alias("InputRows"),
        F.count_if(complete).alias("Complete"),
        F.count_if(positive).alias("Positive"),
        F.count_if(sale).alias("SalesRows"),
        F.count_if(positive & ret).alias("ReturnRows"),
        F.count_distinct(F.when(sale, F.col("CustomerID"))).alias("Customers"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, rows and present values.

    NaN counts as missing for floating-point columns.  All counts come from
    a single aggregation pass.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(fields):
        present = F.col(field.name).isNotNull()
        if field.dataType.typeName() in ("double", "float"):
            present = present & ~F.isnan(field.name)
        aggs.append(F.count_if(present).alias(f"__nn{i}"))
    counts = df.agg(*aggs)
    entries = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', `__nn{i}`"
        for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {entries}) AS (Position, ColumnName, DataType, NonNull)",
        "__rows AS Rows",
    ).select(
        F.col("Position").cast("int"), "ColumnName", "DataType",
        F.col("Rows").cast("long"), F.col("NonNull").cast("long"),
    )


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """A small sample of rows for a quick look at a load."""
    return df.limit(n)
