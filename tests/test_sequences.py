"""Purchase events, the purchase table and the value table."""

import datetime as dt

import pytest

from basketry import schemas
from basketry.operators import cleaning, sequences
from basketry.plans import batch, sql
from tests.conftest import frames_match


@pytest.fixture(scope="module")
def one_customer(spark):
    def line(inv, ts, price, code="A"):
        t = dt.datetime.fromisoformat(ts)
        return (inv, code, "ITEM", 1, t, float(price), 7, "X", t)

    # Made-up purchases of one customer around day and month edges.
    rows = [
        line("1", "2011-01-01 23:00", 10),
        # the second event is two invoices at the same instant
        line("2", "2011-01-02 01:00", 5, "A"),
        line("3", "2011-01-02 01:00", 15, "B"),
        line("4", "2011-02-02 00:59", 30),
        line("5", "2011-03-05 00:59", 40),
        line("6", "2011-03-06 12:00", 50),
    ]
    return cleaning.clean_sales(spark.createDataFrame(rows, schemas.INVOICE_LINES))


def test_events_merge_same_instant(one_customer):
    events = sequences.purchase_events(one_customer).orderBy("InvoiceDate").collect()
    assert len(events) == 5
    second = events[1]
    assert (second["InvoiceNo"], second["Quantity"], second["TotalPrice"], second["StockCode"]) == ("2", 2, 20.0, 2)


def test_purchase_table(one_customer):
    table = sequences.purchase_table(sequences.purchase_events(one_customer)).orderBy("InvoiceDate").collect()
    assert [r["DaysSincePrevPurchase"] for r in table] == [0, 30, 31, 1]
    assert [r["DaysUntilNextPurchase"] for r in table] == [30, 31, 1, 999]
    assert [r["WillPurchaseNextMonth"] for r in table] == [1, 0, 1, 0]
    assert [r["DayOfWeek"] for r in table] == [6, 2, 5, 6]
    assert [r["IsWeekend"] for r in table] == [1, 0, 1, 1]
    assert {r["PurchaseCount"] for r in table} == {5}
    assert table[-1]["NextPurchaseDate"] is None


def test_value_table(one_customer):
    table = sequences.purchase_table(sequences.purchase_events(one_customer))
    values = sequences.value_table(table).orderBy("InvoiceDate").collect()
    assert [r["NextPurchaseValue"] for r in values] == [30.0, 40.0]


@pytest.mark.parametrize("name", ["purchase_events", "purchase_table", "value_table",
                                  "repurchase_rate_by_segment"])
def test_against_sql(spark, small_dir, duck, name):
    got = getattr(batch, name)(spark, small_dir).toPandas()
    expected = duck.execute(getattr(sql, name.upper() + "_SQL")).df()
    assert frames_match(got, expected) == []
