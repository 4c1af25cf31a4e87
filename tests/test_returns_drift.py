"""Returned items and their sales; drift of request values."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import numpy as np

from basketry import schemas
from basketry.operators import cleaning, drift, returns
from basketry.plans import jobs, prediction


def _expected_matches(rows):
    """Items taken back one by one."""
    found, left = Counter(), Counter()
    for item in {(r[6], r[1]) for r in rows}:
        own = [r for r in rows if (r[6], r[1]) == item and r[5] > 0]
        sold = sorted((r[4], r[0], r[5]) for r in own if not r[0].startswith("C") for _ in range(max(r[3], 0)))
        back = sorted((r[4], r[0]) for r in own if r[0].startswith("C") for _ in range(abs(r[3])))
        for when, invoice in back:
            if sold and sold[0][0] <= when:
                _, sale, price = sold.pop(0)
                found[(*item, invoice, sale)] += np.array([1, price])
            else:
                left[(*item, invoice)] += 1
    return found, left


def test_returns_equal_item_by_item_matching(spark):
    """Invoice lines are made up."""
    draw, start, rows = random.Random(3), datetime.datetime(2024, 1, 1), []
    for _ in range(500):
        back = draw.random() < 0.45
        rows.append((("C" if back else "") + str(draw.randrange(60)), draw.choice("pq"), "d", draw.choice([-3, -1, 2]) if back else draw.choice([-1, 1, 2, 5]),
                     start + datetime.timedelta(draw.randrange(40)), draw.choice([0.0, 1.5, 2.0, 4.0]), draw.choice([1, 2, 3]), "x", start))
    rows += rows[:40]
    lines = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    moves = returns.returned_items(lines, cleaning.clean_sales(lines)).cache()
    found, left = _expected_matches(rows)
    got = {tuple(r)[:4]: (r.Items, r.Value) for r in returns.match_returns(moves).collect()}
    assert got.keys() == found.keys() and all(np.allclose(got[k], found[k]) for k in got)
    unmatched = Counter()
    for r in returns.unmatched_returns(moves).collect():
        unmatched[(r.CustomerID, r.StockCode, r.InvoiceNo)] += r.Items
    assert unmatched == left and left and found
    assert returns.match_returns(moves.where("NOT Back")).count() == 0


def test_drift_equals_brute_force(spark):
    draw, feature = np.random.default_rng(2), ["PrevTotalPrice", "Month"]
    training = [(float(v), int(m)) for v, m in zip(draw.normal(size=300).round(1), draw.integers(1, 13, 300))] + [(float("nan"), None)]
    asked = [(datetime.datetime(2024, 1 + i % 3, 5), None if i % 7 == 0 else float(draw.normal(0.5)), None if i % 3 == 2 else int(draw.integers(1, 5))) for i in range(200)]
    got = drift.monthly_drift(spark.createDataFrame(asked, "RequestedAt timestamp_ntz, PrevTotalPrice double, Month int"),
                              spark.createDataFrame(training, "PrevTotalPrice double, Month int"), feature).collect()
    assert len(got) == 6
    for r in got:
        column = feature.index(r.Feature)
        known = np.array([t[column] for t in training if t[column] is not None and t[column] == t[column]], float)
        month = [a[column + 1] for a in asked if a[0].month == r.RequestMonth]
        seen = np.array([round(v, 2) for v in month if v is not None], float)
        assert (r.Requests, r.Missing) == (len(month), len(month) - len(seen))
        points = np.concatenate([known, seen])
        expected = max(abs((known <= v).mean() - (seen <= v).mean()) for v in points) if len(seen) else None
        assert r.Distance is None if expected is None else abs(r.Distance - expected) < 1e-9


def test_jobs_cover_the_tables(spark, small_dir, tmp_path):
    matched = jobs.match_returns_to_sales(spark, small_dir, str(tmp_path)).toPandas()
    unmatched = spark.read.parquet(f"{tmp_path}/unmatched_returns").toPandas()
    back = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").where(cleaning.is_complete() & cleaning.is_return()).where("UnitPrice > 0")
    assert matched.Items.sum() + unmatched.Items.sum() == back.selectExpr("sum(abs(Quantity))").first()[0]
    moved = prediction.request_drift(spark, small_dir).toPandas()
    assert len(moved) % 8 == 0 and moved.Distance.dropna().between(0, 1).all()
