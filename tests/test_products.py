"""Names of stock codes and weekly demand."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from basketry.operators import catalogue, demand
from basketry.plans import jobs


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _expected_names(rows):
    names = {}
    for code in {c for c, _ in rows}:
        own = Counter(" ".join(t.lower().split()) for c, t in rows if c == code and t and t.strip())
        if own:
            support = {a: sum(n for b, n in own.items() if abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2) for a in own}
            best = min(own, key=lambda t: (-support[t], -own[t], t.encode()))
            names[code] = (best, sum(own.values()), support[best], len(own))
    return names


def test_names_equal_brute_force(spark):
    """Descriptions are made up, with random typing errors."""
    draw, rows = random.Random(6), []
    for code, name in (("1", "SET OF 3 GREY BOWLS"), ("1a", "crème  Doormat"), ("2", "mug"), ("3", "aé")):
        for _ in range(120):
            text = list(name)
            for _ in range(draw.choice([0, 0, 1, 2, 3, 4])):
                at = draw.randrange(len(text) + 1)
                text[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "E", " ", "é"])
            rows.append((code, "".join(text)))
    rows += [("2", None), ("2", "  \t"), ("4", None), ("5", "a" * 5000), ("5", "a" * 4999 + "b"), ("5", "?"), ("6", "b"), ("6", "a")]
    got = catalogue.stock_code_names(spark.createDataFrame(rows, "StockCode string, Description string"))
    assert {r.StockCode: tuple(r)[1:] for r in got.collect()} == _expected_names(rows)


def _sold(spark, series, end):
    """One line per product and week with sales, the last on the Sunday ``end``."""
    rows = [(code, end - datetime.timedelta(weeks=len(items) - 1 - i), n) for code, items in series.items() for i, n in enumerate(items) if n]
    return spark.createDataFrame(rows, "StockCode string, InvoiceDate timestamp_ntz, Quantity long")


def test_forecasts_follow_level_and_season(spark):
    end, year = datetime.datetime(2024, 12, 8, 12), [(i * 7) % 52 if i % 5 else 0 for i in range(52)]
    series = {"steady": [7] * 52, "long": [7] * 200, "season": year * 3, "new": [4], "gone": [9] + [0] * 60 + [0], "shifted": year[20:] + year * 3}
    weeks = demand.weekly_items(_sold(spark, series, end)).cache()
    got = {}
    for r in demand.forecast_weeks(weeks, weeks.selectExpr("max(WeekStart)").scalar()).collect():
        got.setdefault(r.StockCode, {})[r.WeekStart] = r.Items
    mondays = [datetime.date(2024, 12, 9) + datetime.timedelta(weeks=i) for i in range(13)]
    assert set(got) == set(series) and all(sorted(f) == mondays for f in got.values())
    values = {code: [f[m] for m in mondays] for code, f in got.items()}
    for code, level in (("steady", 7), ("long", 7), ("new", 4)):
        assert values[code] == pytest.approx([level] * 13)
    assert values["season"] == pytest.approx(year[:13]) and values["shifted"] == pytest.approx(year[:13]) and 0 < values["gone"][0] < 0.1
    assert demand.weekly_items(_sold(spark, {"x": [5, 5]}, end - datetime.timedelta(1))).count() == 1  # the last week lacks its Sunday


def test_product_tables_are_stored(spark, small_dir, tmp_path):
    forecast = jobs.weekly_demand_forecast(spark, small_dir, str(tmp_path))
    assert forecast.where("Items < 0 OR Items IS NULL OR isnan(Items)").count() == 0 and forecast.count() % 13 == 0
    error = spark.read.parquet(f"{tmp_path}/forecast_error").first()
    assert error.Forecasts > 0 and error.AbsoluteError > 0
    names = jobs.stock_code_names(spark, small_dir, str(tmp_path))
    assert names.count() == spark.read.parquet(f"{tmp_path}/stock_code_names").count() > 1000
