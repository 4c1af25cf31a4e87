"""Gapless numbering of rows without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import saved


def number_in_groups(rows: DataFrame, group: str, key: str, name: str, cells: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, in a repeatable order.

    Every group is dealt over ``cells`` hash cells of ``key``.  A cell numbers
    its own rows and starts where the cells before it end, so a group that
    holds most of the table is still spread over many tasks.  ``group`` must
    not be null; rows equal in ``key`` follow each other in any order.
    """
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(cells)).cast("int"))
    before = Window.partitionBy(group).orderBy("_cell")
    starts = (celled.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_cell", (F.sum("_rows").over(before) - F.col("_rows")).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(F.col(key).asc_nulls_last()))
    return (celled.withColumn("_row", inside).join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_row") - 1).drop("_cell", "_start", "_row"))


def number_sorted(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the place of each row, from 0, when sorted by ``column``, nulls last.

    The sort is a range partitioning; partitions then start where the ones
    before them end, so no task sees more than its own range.
    """
    ordered = saved(rows.orderBy(F.col(column).asc_nulls_last())
                    .withColumn("_id", F.monotonically_increasing_id()))
    placed = ordered.withColumns({"_part": F.shiftright("_id", 33),
                                  "_row": F.col("_id").bitwiseAND((1 << 33) - 1)})
    starts = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start")))
    return (placed.join(starts, "_part").withColumn(name, F.col("_start") + F.col("_row"))
            .drop("_id", "_part", "_row", "_start"))
