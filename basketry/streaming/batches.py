"""Idempotent per-batch storage for ``foreachBatch`` outputs.

A batch's rows go to ``<root>/batch_id=<n>``, written with overwrite: if a
batch is replayed after a failure it replaces its own earlier attempt and
nothing is counted twice.  Readers see the folder as one table with a
``batch_id`` column.

Outputs that change earlier results store each batch's changes and are put
together when they are read.  :func:`summarize` writes the current state as one
table; run it now and then, and readers start from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Store one batch's rows, replacing an earlier attempt of that batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """All stored batches (optionally only those before ``before``)."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(f"{root}/batch_id=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def read_state(spark: SparkSession, root: str, schema: StructType, fold: Callable[[DataFrame], DataFrame],
               before: int | None = None) -> DataFrame:
    """The current state: the latest summary and all batches after it, put together by ``fold``.

    ``fold`` gets rows with a ``batch_id`` and returns rows of ``schema``.
    With ``before``, the state that a batch of that number meets.
    """
    summaries = read_batches(spark, f"{root}/summaries", schema, before)
    last = summaries.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    later = read_batches(spark, f"{root}/batches", schema, before).where(F.col("batch_id") > last)
    return fold(summaries.where(F.col("batch_id") == last).unionByName(later))


def summarize(spark: SparkSession, root: str, schema: StructType, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Store the state as of the latest batch, so that earlier batches need not be read again."""
    last = read_batches(spark, f"{root}/batches", schema).agg(F.max("batch_id")).first()[0]
    if last is not None:
        write_batch(read_state(spark, root, schema, fold), f"{root}/summaries", last)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row from the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r", "batch_id")


def latest_version(df: DataFrame) -> DataFrame:
    """Rows of the newest stored batch (for outputs that store full versions)."""
    last = df.agg(F.max("batch_id")).first()[0]
    if last is None:
        return df.where(F.lit(False)).drop("batch_id")
    return df.where(F.col("batch_id") == last).drop("batch_id")
