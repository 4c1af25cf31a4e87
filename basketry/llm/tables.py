"""Reading the corpus tables and keeping intermediate results.

Intermediate tables go to the shared folder named by ``spark.checkpoint.dir``,
so a lost executor costs a re-read and never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.session import checkpoint_root
from basketry.sources.tables import read_table, table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return read_table(spark, table_path(data_dir, name))


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
