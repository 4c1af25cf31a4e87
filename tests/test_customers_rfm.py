"""Customer features, exact quantiles and RFM scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from basketry.plans import batch, sql
from tests.conftest import frames_match


def _features(spark, recency, frequency, monetary):
    rows = [(i + 1, int(r), int(f), float(m)) for i, (r, f, m) in enumerate(zip(recency, frequency, monetary))]
    return spark.createDataFrame(rows, "CustomerID bigint, Recency bigint, Frequency bigint, Monetary double")


def test_approx_features_error_bounds(spark, small_dir):
    exact = batch.customer_features(spark, small_dir).toPandas().set_index("CustomerID")
    approx = batch.approx_customer_features(spark, small_dir).toPandas().set_index("CustomerID")
    joined = exact.join(approx, rsuffix="_a")
    for col in ("Frequency", "UniqueProducts"):
        err = (joined[f"{col}_a"] - joined[col]).abs() / joined[col]
        assert (err <= 0.05).mean() >= 0.99 and (err <= 0.15).all() and (joined[f"{col}_a"] >= 1).all()
    assert (joined["Monetary"] == joined["Monetary_a"]).all()


def test_approx_monthly_within_five_percent(spark, small_dir):
    approx = batch.approx_monthly_customers(spark, small_dir).toPandas()
    exact = batch.sales(spark, small_dir).groupBy("Year", "Month").agg(
        F.count_distinct("CustomerID").alias("c"), F.count_distinct("InvoiceNo").alias("i")).toPandas()
    m = approx.merge(exact, on=["Year", "Month"])
    assert len(m) == len(approx) == len(exact)
    assert ((m.Customers - m.c).abs() <= 0.05 * m.c).all() and ((m.Invoices - m.i).abs() <= 0.05 * m.i).all()


@pytest.mark.parametrize("name", ["customer_features", "overview_kpis", "quantile_edges", "rfm_segments",
                                  "segment_distribution", "segment_kpis"])
def test_against_sql(spark, small_dir, duck, name):
    got = getattr(batch, name)(spark, small_dir).toPandas()
    expected = duck.execute(getattr(sql, name.upper() + "_SQL")).df()
    assert frames_match(got, expected) == []
