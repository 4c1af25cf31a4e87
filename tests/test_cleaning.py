"""Cleaning rules on hand-made lines and against SQL over the real tables."""

import datetime as dt

import pytest

from basketry import schemas
from basketry.operators import cleaning
from basketry.plans import batch, sql
from tests.conftest import frames_match

# A made-up invoice line; each test row changes one field of it.
BASE = ("1001", "A1", "MUG", 2, dt.datetime(2011, 1, 3, 9, 0), 2.5, 1, "France", dt.datetime(2011, 1, 3, 9, 5))


def _row(**changes):
    names = [f.name for f in schemas.INVOICE_LINES.fields]
    values = dict(zip(names, BASE))
    values.update(changes)
    return tuple(values[n] for n in names)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        _row(),                                     # plain sale
        _row(), _row(),                             # repeated line: both stay
        _row(Description=None),                     # incomplete: dropped
        _row(Country=None),
        _row(CustomerID=None),
        _row(UnitPrice=0.0),                        # non-positive price: dropped
        _row(UnitPrice=-1.0),
        _row(UnitPrice=float("nan")),               # NaN price: dropped
        _row(InvoiceNo="C1001", Quantity=-2),       # cancellation: dropped, not a return
        _row(InvoiceNo="C1002", Quantity=2),        # return
        _row(InvoiceNo="c1003"),                    # lower-case c: a sale
        _row(Description="  Mug, large  "),         # text kept exactly
    ]
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def test_sales_rows(lines):
    sales = cleaning.clean_sales(lines).collect()
    assert len(sales) == 5
    first = sales[0].asDict()
    assert first["TotalPrice"] == 5.0 and first["DayOfWeek"] == 0 and first["Hour"] == 9
    assert first["IsReturn"] == 0
    assert {r["InvoiceNo"] for r in sales} == {"1001", "c1003"}
    assert "  Mug, large  " in {r["Description"] for r in sales}
    assert [f.name for f in cleaning.clean_sales(lines).schema.fields] == [f.name for f in schemas.SALES.fields]


def test_returns_rows(lines):
    returns = cleaning.split_returns(lines).collect()
    assert [r["InvoiceNo"] for r in returns] == ["C1002"]
    assert returns[0]["IsReturn"] == 1


def test_audit_laws(lines):
    a = cleaning.cleaning_audit(lines).first().asDict()
    assert a["Customers"] == 1
    assert a["SalesRows"] + a["ReturnRows"] == a["Positive"] <= a["Complete"] <= a["InputRows"]
    assert (a["InputRows"], a["Complete"], a["Positive"], a["SalesRows"], a["ReturnRows"]) == (13, 9, 6, 5, 1)


def test_profile_counts_nan_as_missing(lines):
    prof = {r["ColumnName"]: r for r in cleaning.profile_table(lines).collect()}
    assert prof["UnitPrice"]["NonNull"] == 12 and prof["UnitPrice"]["Rows"] == 13
    assert prof["InvoiceDate"]["DataType"] == "timestamp_ntz" and prof["Quantity"]["DataType"] == "bigint"


def test_missing_input_fails_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        batch.clean_invoice_lines(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("name", ["clean_invoice_lines", "split_returns", "cleaning_audit",
                                  "profile_invoice_lines", "snapshot_date"])
def test_against_sql(spark, small_dir, duck, name):
    job = getattr(batch, name)
    got = (job(spark, small_dir, show_sample=False) if name == "profile_invoice_lines"
           else job(spark, small_dir)).toPandas()
    expected = duck.execute(getattr(sql, name.upper() + "_SQL")).df()
    assert frames_match(got, expected) == []
