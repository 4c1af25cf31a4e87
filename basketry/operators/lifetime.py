"""What customers will spend, from a model of when they buy and when they leave.

An active customer buys at random at a constant rate and, after every purchase,
leaves for good with a constant probability.  Over customers the rates are
gamma distributed (``shape``, ``days``) and the leaving probabilities beta
distributed (``leave``, ``stay``): the modified BG/NBD model.  The parameters
are fitted by Newton's method.  Each step is one pass over the customers, whose
tasks return the likelihood of their rows with its slopes and curvatures.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import saved

_DAY = 86_400_000_000.0
_LIMIT = math.log(1e7)


class PurchaseModel(NamedTuple):
    """Gamma distribution of the purchase rate per day, beta distribution of leaving after a purchase."""
    shape: float
    days: float
    leave: float
    stay: float


def purchase_histories(events: DataFrame) -> DataFrame:
    """Per customer: repeat purchases, days from the first to the last and to the latest of all, mean value."""
    latest = events.select(F.max("InvoiceDate")).scalar()
    first, last = F.min("InvoiceDate"), F.max("InvoiceDate")
    return events.groupBy("CustomerID").agg(
        (F.count(F.lit(1)) - 1).alias("Repeats"), first.alias("First"), last.alias("Last"), F.avg("TotalPrice").alias("MeanValue")).select(
        "CustomerID", "Repeats", (F.timestamp_diff("MICROSECOND", F.col("First"), F.col("Last")) / _DAY).alias("Active"),
        (F.timestamp_diff("MICROSECOND", F.col("First"), latest) / _DAY).alias("Observed"), "MeanValue")


def _log_odds_left(model: PurchaseModel, x, active, observed):
    """Log of the odds that a customer has left by the snapshot."""
    r, alpha, a, b = model
    return np.log(a) - np.log(b + x) + (r + x) * (np.log(alpha + observed) - np.log(alpha + active))


def _row_terms(model: PurchaseModel, x: np.ndarray, active: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Log-likelihood of the silence since the last purchase, its gradient and its Hessian, summed over rows."""
    r, alpha, a, b = model
    left = 1 / (1 + np.exp(-_log_odds_left(model, x, active, observed)))
    ends, zero = {1: active, 0: observed}, np.zeros(len(x))
    slopes = {k: np.stack([-np.log(alpha + t), -(r + x) / (alpha + t), zero + k / a, -k / (b + x)]) for k, t in ends.items()}
    value = -(r + x) * np.log(alpha + observed) + np.logaddexp(0, _log_odds_left(model, x, active, observed))
    gradient = left * slopes[1] + (1 - left) * slopes[0]
    apart = slopes[1] - slopes[0]
    hessian = (apart * (left * (1 - left))) @ apart.T
    for k, share in ((1, left), (0, 1 - left)):
        cross, own = (share / (alpha + ends[k])).sum(), (share * (r + x) / (alpha + ends[k]) ** 2).sum()
        hessian += np.array([[0, -cross, 0, 0], [-cross, own, 0, 0], [0, 0, -k * share.sum() / a ** 2, 0], [0, 0, 0, k * (share / (b + x) ** 2).sum()]])
    return np.concatenate([[value.sum()], gradient.sum(1), hessian.reshape(-1)])


def _count_terms(model: PurchaseModel, repeats: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """The part of the log-likelihood that depends on the number of repeat purchases alone, with its derivatives."""
    r, alpha, a, b = model
    steps = np.arange(repeats.max() + 1.0)

    def rising(start, more):  # log of start * (start + 1) * ... with repeats + more factors, and two derivatives
        tables = np.log(start + steps), 1 / (start + steps), -1 / (start + steps) ** 2
        return [(np.concatenate([[0], np.cumsum(t)])[repeats + more] * customers).sum() for t in tables]

    n = customers.sum()
    rate, stays, all_ = rising(r, 0), rising(b, 1), rising(a + b, 1)
    value = rate[0] + n * r * math.log(alpha) + stays[0] - all_[0]
    gradient = [rate[1] + n * math.log(alpha), n * r / alpha, -all_[1], stays[1] - all_[1]]
    hessian = [[rate[2], n / alpha, 0, 0], [n / alpha, -n * r / alpha ** 2, 0, 0], [0, 0, -all_[2], -all_[2]], [0, 0, -all_[2], stays[2] - all_[2]]]
    return np.concatenate([[value], gradient, np.reshape(hessian, -1)])


def fit_purchase_model(histories: DataFrame, rounds: int = 60) -> PurchaseModel:
    """The likeliest parameters, given each customer's first purchase.

    Parameters stay between 1e-7 and 1e7: where customers don't differ, the
    likelihood has no greatest value and ever larger ones fit a little better.
    Without customers all are 1.
    """
    rows = saved(histories.select("Repeats", "Active", "Observed"))
    counts = rows.groupBy("Repeats").agg(F.count(F.lit(1)).alias("n"), F.sum("Observed").alias("days")).collect()
    if not counts:
        return PurchaseModel(1.0, 1.0, 1.0, 1.0)
    repeats, customers = (np.array([r[i] for r in counts], np.int64) for i in (0, 1))

    def terms(place):
        model = PurchaseModel(*np.exp(place).tolist())

        def add(batches):
            total = np.zeros(21)
            for batch in batches:
                total += _row_terms(model, *[c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

        parts = [r.sums for r in rows.mapInArrow(add, "sums array<double>").collect()]  # one row for each partition
        sums = np.array([math.fsum(p) for p in zip(*parts)]) + _count_terms(model, repeats, customers)
        scale, slope = np.exp(place), sums[1:5]
        return sums[0], scale * slope, np.outer(scale, scale) * sums[5:].reshape(4, 4) + np.diag(scale * slope)

    days = sum(r.days for r in counts) / (repeats @ customers + customers.sum())
    place = np.log([1.0, max(days, 1e-3), 1.0, 1.0])
    value, slope, curve = terms(place)
    for _ in range(rounds):
        sizes, axes = np.linalg.eigh(curve)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(sizes), 1e-9 * customers.sum()))
        step *= min(1, 2 / np.linalg.norm(step)) if step.any() else 1
        while np.abs(step).max() > 1e-9:
            tried = np.clip(place + step, -_LIMIT, _LIMIT)
            found = terms(tried)
            if found[0] > value:
                break
            step = step / 4
        else:
            break
        gain, place, (value, slope, curve) = found[0] - value, tried, found
        if gain < 1e-12 * abs(value):
            break
    return PurchaseModel(*np.exp(place).tolist())


def expected_purchases(model: PurchaseModel, x: np.ndarray, observed: np.ndarray, ahead: float) -> np.ndarray:
    """Mean purchases in the next ``ahead`` days of customers who are active now.

    The mean over the leaving probability p is an integral with sharp ends;
    steps that are even in s, with log(p / (1 - p)) = pi sinh(s), resolve both.
    """
    s = np.arange(-8, 4, 0.02)
    odds = np.pi * np.sinh(s)
    log_p, log_rest = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    p = np.maximum(np.exp(log_p), 1e-300)
    out = np.zeros(len(x))
    for at in range(0, len(x), 1024):
        count, days = x[at:at + 1024, None], observed[at:at + 1024, None]
        weight = model.leave * log_p + (model.stay + count + 1) * log_rest + np.log(np.cosh(s))
        weight = np.exp(weight - weight.max(1, keepdims=True))
        bought = -np.expm1(-(model.shape + count) * np.log1p(p * ahead / (model.days + days))) / p
        out[at:at + 1024] = (weight * bought).sum(1) / weight.sum(1)
    return out


def customer_values(histories: DataFrame, model: PurchaseModel, ahead: float = 365.0) -> DataFrame:
    """Chance of being active, and purchases and spend expected in the next ``ahead`` days, per customer."""
    def value(batches):
        for batch in batches:
            x, active, observed, mean = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("Repeats", "Active", "Observed", "MeanValue"))
            here = 1 / (1 + np.exp(_log_odds_left(model, x, active, observed)))
            bought = here * expected_purchases(model, x, observed, ahead)
            yield pa.RecordBatch.from_arrays([batch["CustomerID"], *map(pa.array, (here, bought, bought * mean))],
                                             ["CustomerID", "ProbabilityActive", "ExpectedPurchases", "ExpectedValue"])

    return histories.mapInArrow(value, "CustomerID bigint, ProbabilityActive double, ExpectedPurchases double, ExpectedValue double")
