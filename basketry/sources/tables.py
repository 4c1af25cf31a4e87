"""Parquet and CSV tables with declared schemas.

Inputs are read with a fixed schema rather than inferred types, so a file
with a drifted column fails loudly instead of silently changing a type.
A data folder holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None,
               fmt: str = "parquet", **options) -> DataFrame:
    """Scan a table, failing with a clear message if it is absent."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        if fmt == "parquet" and isinstance(schema, StructType):
            missing = set(schema.names) - set(spark.read.parquet(path).columns)
            if missing:
                raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"input table not found: {path}") from err
        raise


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """The state of a table's files: changes whenever one is replaced, added or removed.

    Opens no file: the listing gives each one's path, size and time of change.
    """
    path = table_path(data_dir, name)
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    return (path, *files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())


def dealt_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in parts of moderate size with few values of ``keys`` each, for a partitioned write.

    Spark splits a large part only between the tasks that its rows come from.
    Where the input is in order of the keys, one such task has most rows of a
    value, so each value is dealt out as 16 shares.
    """
    share = F.pmod(F.xxhash64(*[c for c in df.columns if c not in keys]), F.lit(16))
    return df.withColumn("__share", share).hint("rebalance", *keys, "__share").drop("__share")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, **options) -> str:
    """Overwrite a table at ``path``; CSV is written with a header.

    A task sorts its rows by ``partition_by`` before it writes them, so they are
    dealt into parts of moderate size first, large partitions into several.
    """
    if partition_by:
        df = dealt_by(df, partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines: eight source columns plus ``LoadedAt``."""
    return read_table(spark, table_path(data_dir, "invoice_lines"), schemas.INVOICE_LINES)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the second channel's CSV export files."""
    return read_table(spark, table_path(data_dir, "export_lines"), schemas.EXPORT_LINES)


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to score one purchase each."""
    return read_table(spark, table_path(data_dir, "scoring_requests"), schemas.SCORING_REQUESTS)


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned marketing campaigns."""
    return read_table(spark, table_path(data_dir, "campaigns"), schemas.CAMPAIGNS)
