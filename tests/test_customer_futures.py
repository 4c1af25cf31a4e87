"""Migration, targets, survival, outcomes, recommendations, lifetime value and the backtest."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import lifetime, sequences
from basketry.plans import batch, jobs, sql
from tests.conftest import frames_match


@pytest.mark.parametrize("name", ["rfm_segment_migration", "repurchase_survival", "request_outcomes"])
def test_jobs_match_their_statements(spark, small_dir, duck, name):
    got = getattr(batch, name)(spark, small_dir).toPandas()
    assert frames_match(got, duck.execute(getattr(sql, f"{name.upper()}_SQL")).df()) == []


def test_outcomes_are_added_up_without_sorting(spark):
    requests = spark.sql("SELECT 1L RequestID, 7L CustomerID, TIMESTAMP_NTZ '2024-01-20 10:00:00' RequestedAt")
    events = spark.sql("""SELECT 7L CustomerID, t InvoiceDate, p TotalPrice FROM VALUES
        (TIMESTAMP_NTZ '2024-01-20 10:00:00', 1D), (TIMESTAMP_NTZ '2024-01-20 10:00:01', 2D), (TIMESTAMP_NTZ '2024-01-31 23:00:00', 4D),
        (TIMESTAMP_NTZ '2024-02-01 00:00:00', 8D), (TIMESTAMP_NTZ '2024-02-20 09:59:59', 16D), (TIMESTAMP_NTZ '2024-02-20 10:00:00', 32D) AS v(t, p)""")
    outcomes = sequences.request_outcomes(requests, events)
    assert [tuple(r) for r in outcomes.collect()] == [(1, 1, 4, 2.0, 30.0)]
    assert "SortAggregate" not in outcomes._jdf.queryExecution().executedPlan().toString()


# --- recommendations ------------------------------------------------------------


# --- lifetime value ---------------------------------------------------------------

def _simulated(model, customers, seed):
    """Repeat purchases, days to the last one and days observed of made-up customers who follow the model."""
    draw, rows = np.random.default_rng(seed), []
    for _ in range(customers):
        rate, leaving, observed = draw.gamma(model.shape, 1 / model.days), draw.beta(model.leave, model.stay), draw.uniform(100, 400)
        time, count = 0.0, 0
        while draw.random() >= leaving:
            gap = draw.exponential(1 / rate)
            if time + gap > observed:
                break
            time, count = time + gap, count + 1
        rows.append((count, time, observed))
    return np.array(rows)


def test_fit_finds_the_greatest_likelihood(spark):
    rows = _simulated(lifetime.PurchaseModel(1.5, 30.0, 1.2, 4.0), 6000, 3)
    histories = spark.createDataFrame([(int(x), float(t), float(n)) for x, t, n in rows], "Repeats long, Active double, Observed double").repartition(3)
    model = lifetime.fit_purchase_model(histories)
    assert np.allclose(model, (1.5, 30.0, 1.2, 4.0), rtol=0.35)
    x, t, n = rows[:, 0].astype(int), rows[:, 1], rows[:, 2]
    counts = np.unique(x, return_counts=True)

    def likelihood(m):
        return lifetime._row_terms(m, x, t, n)[0] + lifetime._count_terms(m, *counts)[0]

    best = likelihood(model)
    for i in range(4):
        for factor in (0.98, 1.02):
            assert likelihood(model._replace(**{model._fields[i]: model[i] * factor})) < best


def test_values_equal_a_weighted_simulation(spark):
    model = lifetime.PurchaseModel(0.8, 20.0, 0.7, 2.5)
    draw = np.random.default_rng(8)
    rate, leaving = draw.gamma(model.shape, 1 / model.days, 2_000_000), draw.beta(model.leave, model.stay, 2_000_000)
    cases = [(0, 0.0, 0.0), (0, 0.0, 300.0), (2, 40.0, 60.0), (6, 200.0, 300.0), (3, 50.0, 350.0)]
    table = spark.createDataFrame([(i, *c, 10.0) for i, c in enumerate(cases)], "CustomerID long, Repeats long, Active double, Observed double, MeanValue double")
    got = {r.CustomerID: r for r in lifetime.customer_values(table, model).collect()}
    for i, (x, active, observed) in enumerate(cases):
        here = (1 - leaving) ** (x + 1) * rate ** x * np.exp(-rate * observed)
        gone = leaving * (1 - leaving) ** x * rate ** x * np.exp(-rate * active)
        bought = here * -np.expm1(-rate * leaving * 365) / leaving
        total = here.sum() + gone.sum()
        assert got[i].ProbabilityActive == pytest.approx(here.sum() / total, rel=0.02)
        assert got[i].ExpectedPurchases == pytest.approx(bought.sum() / total, rel=0.03)
        assert got[i].ExpectedValue == pytest.approx(10 * got[i].ExpectedPurchases)


def test_lifetime_tables_are_stored(spark, small_dir, tmp_path):
    values = jobs.customer_lifetime_value(spark, small_dir, str(tmp_path)).toPandas()
    assert values.ProbabilityActive.between(0, 1).all() and (values.ExpectedPurchases >= 0).all() and np.isfinite(values.ExpectedValue).all()
    assert (np.array(spark.read.parquet(f"{tmp_path}/purchase_model").first()) > 0).all()
    empty = spark.createDataFrame([], "Repeats long, Active double, Observed double")
    assert lifetime.fit_purchase_model(empty) == (1, 1, 1, 1)


# --- backtest ---------------------------------------------------------------------

def test_features_know_nothing_of_later_purchases(spark, small_dir):
    events = batch.purchase_events(spark, small_dir).cache()
    cutoff = datetime.datetime(2024, 9, 1)
    features = ["CustomerID", "InvoiceDate", "DaysSincePrevPurchase", "PrevQuantity", "PrevUniqueProducts", "PurchaseCount", "DayOfWeek", "WillPurchaseNextMonth"]
    whole, early = (sequences.purchase_table(e, hindsight=False).select(features).where(F.col("InvoiceDate") < cutoff - datetime.timedelta(31)).toPandas()
                    for e in (events, events.where(F.col("InvoiceDate") < cutoff)))
    assert len(early) > 50 and frames_match(whole, early) == []


def test_backtest_scores_settled_later_purchases(spark, small_dir, tmp_path):
    rows = jobs.repurchase_backtest(spark, small_dir, str(tmp_path)).toPandas()
    latest = batch.snapshot_date(spark, small_dir).first()[0]
    assert rows.InvoiceDate.min() >= latest - datetime.timedelta(90) and rows.InvoiceDate.max() <= latest - datetime.timedelta(31)
    assert rows.Probability.between(0, 1).all() and ((rows.Probability > 0.5) == (rows.Prediction == 1)).all()
    metrics = spark.read.parquet(f"{tmp_path}/backtest_metrics").first()
    assert metrics.TP + metrics.FP + metrics.FN + metrics.TN == len(rows) and 0 <= metrics.F1 <= 1
