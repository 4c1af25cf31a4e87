"""Layout of written tables."""

import glob

from pyspark.sql import functions as F

from basketry.sources.tables import write_table


def test_partitioned_tables_are_dealt_out_before_they_are_sorted(spark, tmp_path):
    rows = spark.range(0, 1000, numPartitions=8).withColumn("Month", F.col("id") % 2)
    path = write_table(rows, str(tmp_path / "sales"), partition_by=["Month"])
    assert spark.read.parquet(path).count() == 1000
    # Without dealing them out, every task writes a file into every month.
    assert len(glob.glob(f"{path}/Month=*/*.parquet")) == 2


def test_a_month_read_by_one_task_is_written_by_several(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        rows = spark.range(100_000, numPartitions=1).selectExpr("id", "sha2(string(id), 256) AS Text", "2024 AS Year", "3 AS Month")
        path = write_table(rows, str(tmp_path / "sales"), partition_by=["Year", "Month"])
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{path}/Year=2024/Month=3/*.parquet")) > 1
    assert spark.read.parquet(path).selectExpr("count(DISTINCT id)", "count(*)").first()[:] == (100_000, 100_000)
