"""Jobs leave the tables and models they name, equal to what they return."""
from basketry.plans import jobs


def test_sales_and_returns_are_stored(spark, small_dir, tmp_path):
    sales = jobs.clean_invoice_lines(spark, small_dir, str(tmp_path))
    assert sales.count() == spark.read.parquet(str(tmp_path / "sales")).count() > 0
    returns = spark.read.parquet(str(tmp_path / "returns"))
    assert returns.where("IsReturn = 0").count() == 0
    assert returns.count() == jobs.split_returns(spark, small_dir).count()
