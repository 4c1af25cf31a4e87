"""Physical plans: pushdown, pruning and no Python in the hot path."""

import contextlib
import io

import pytest

from basketry.plans import batch, sql
from basketry.sources.tables import table_version
from tests.conftest import frames_match


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["clean_invoice_lines", "customer_features", "purchase_table",
                                  "value_table", "rfm_segments"])
def test_no_python_in_core_jobs(spark, small_dir, name):
    plan = _plan(getattr(batch, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(batch.customer_features(spark, small_dir))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "LoadedAt" not in read_schema
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThan(Quantity,0)" in pushed and "IsNotNull(CustomerID)" in pushed


def test_sequence_windows_split_customers_by_month(spark, small_dir):
    plan = _plan(batch.purchase_table(spark, small_dir))
    exchanges = [line for line in plan.split("\n") if line.startswith("Arguments: hashpartitioning(")]
    # Event rows are shuffled by customer and month, so a large account is
    # split; only the per-month summary rows are grouped by customer alone.
    assert any("CustomerID" in line and "__b" in line for line in exchanges)
    windows = [line for line in plan.split("\n") if "lag(InvoiceDate" in line]
    assert windows and all("__b" in line for line in windows)


def test_missing_column_is_an_error(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").withColumnRenamed("Country", "Land")
    lines.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    with pytest.raises(ValueError, match="Country"):
        batch.clean_invoice_lines(spark, str(tmp_path))


def test_changed_input_changes_the_result(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    path, before = str(tmp_path / "invoice_lines.parquet"), []
    for part in (lines, lines.where("CustomerID % 2 = 0")):
        part.write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        before.append((batch.overview_kpis(spark, str(tmp_path)).first()[0], batch.purchase_table(spark, str(tmp_path)).count(),
                       table_version(spark, str(tmp_path), "invoice_lines")))
    assert before[1][0] < before[0][0] and before[1][1] < before[0][1] and before[1][2] != before[0][2]


@pytest.mark.parametrize("name", ["churn_cohorts", "returns_by_product", "product_affinity"])
def test_trends_against_sql(spark, small_dir, duck, name):
    got = getattr(batch, name)(spark, small_dir).toPandas()
    assert frames_match(got, duck.execute(getattr(sql, name.upper() + "_SQL")).df()) == []


def test_sketched_features_stay_close(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = batch.customer_features(spark, folder).toPandas().set_index("CustomerID")
    near = batch.approx_customer_features(spark, folder).toPandas().set_index("CustomerID").loc[exact.index]
    for column in ("Frequency", "UniqueProducts"):
        assert ((near[column] - exact[column]).abs() / exact[column]).max() < 0.15
