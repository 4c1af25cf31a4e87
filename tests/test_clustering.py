"""Standardization, silhouette and k-means invariants."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import clustering
from basketry.schemas import CLUSTER_FEATURES


def _points(spark, coords, labels=None):
    rows = []
    for i, c in enumerate(coords):
        vals = list(c) + [0.0] * (len(CLUSTER_FEATURES) - len(c))
        rows.append((i + 1, *[float(v) for v in vals], int(labels[i]) if labels is not None else 0))
    cols = ", ".join(f"{c} double" for c in CLUSTER_FEATURES)
    return spark.createDataFrame(rows, f"CustomerID bigint, {cols}, L int")


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_population_standardization(spark):
    df = _points(spark, [[v] for v in [0, 1, 2, 6, 10, 11]])
    m = clustering.feature_moments(df)
    assert m["Recency"][0] == pytest.approx(5.0) and m["Recency"][1] == pytest.approx(4.320494, abs=1e-6)
    z = clustering.standardize(df).toPandas()
    assert z["Recency"].mean() == pytest.approx(0, abs=1e-12)
    assert z["Recency"].std(ddof=0) == pytest.approx(1.0)
    assert (z["Frequency"] == 0).all()


def test_silhouette_six_points(spark):
    df = _points(spark, [[v] for v in [0, 1, 2, 6, 10, 11]], labels=[0, 0, 0, 1, 1, 1])
    got = clustering.silhouette_by_k(df, {2: F.col("L")}).first()["Silhouette"]
    assert got == pytest.approx(0.669378, abs=1e-6)


def test_silhouette_blocks_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    labels = rng.integers(0, 4, 300)
    labels[0] = 3
    df = _points(spark, x, labels)
    exact = clustering.silhouette_by_k(df, {4: F.col("L")}, block_size=64).first()["Silhouette"]
    assert exact == pytest.approx(_brute_silhouette(x, labels), abs=1e-9)
    est = clustering.silhouette_estimate(df, {4: F.col("L")}, sample_size=120, seed=7).first()
    assert est["Scored"] >= 120 and abs(est["Silhouette"] - exact) < 0.05
    full = clustering.silhouette_estimate(df, {4: F.col("L")}, sample_size=1000).first()
    assert full["Scored"] == 300 and full["Silhouette"] == pytest.approx(exact, abs=1e-12)


def test_sweep_recovers_planted_blobs(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0, 0, 0], [20, 0, 0], [0, 20, 0]])
    x = np.vstack([c + rng.normal(scale=0.5, size=(40, 3)) for c in centres])
    features = _points(spark, x).drop("L")
    table, chosen, models = clustering.sweep(features, ks=(2, 3, 4), restarts=3)
    assert chosen == 3
    rows = table.collect()
    assert sum(r["Chosen"] for r in rows) == 1
    assert all(-1 <= r["Silhouette"] <= 1 for r in rows)
    labelled = clustering.assign_clusters(features, models[3]).toPandas().sort_values("CustomerID")
    truth = np.repeat([0, 1, 2], 40)
    assert len(set(zip(truth, labelled["Cluster"]))) == 3


def test_restarts_converge_to_nearest_means(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2))
    features = _points(spark, x).drop("L")
    table = clustering.kmeans_restarts(features, k=4, restarts=4).toPandas()
    kept = table[table.Kept]
    assert len(kept) == 1 and kept.Inertia.iloc[0] == table.Inertia.min()
    assert (table.Iterations <= clustering.MAX_ROUNDS).all()
    # The law of a converged fit: every point is nearest its own cluster's mean.
    moments = clustering.feature_moments(features)
    points = clustering._scaled_points(features, moments, list(CLUSTER_FEATURES))
    km = clustering.BatchedKMeans(points, [(4, 42)]).fit()
    z = np.stack(points.orderBy("CustomerID").toPandas()["x"].to_numpy())
    labels = ((z[:, None, :] - km.centers[0][None]) ** 2).sum(-1).argmin(1)
    means = np.array([z[labels == j].mean(0) for j in range(4)])
    nearest = ((z[:, None, :] - means[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == labels).all() and len(set(labels)) == 4
    inertia = sum(((z[labels == j] - means[j]) ** 2).sum() for j in range(4))
    assert km.inertia[0] == pytest.approx(inertia, rel=1e-9)


def test_estimate_close_to_exact_above_sample_size(spark):
    rng = np.random.default_rng(9)
    x = np.vstack([rng.normal(loc=c, size=(2000, 3)) for c in (0.0, 3.0, 6.0)])
    df = _points(spark, x, labels=np.repeat([0, 1, 2], 2000))
    labels = {3: F.col("L"), 2: F.pmod(F.col("CustomerID"), F.lit(2))}
    exact = {r["K"]: r["Silhouette"] for r in clustering.silhouette_by_k(df, labels).collect()}
    est = {r["K"]: (r["Silhouette"], r["Scored"])
           for r in clustering.silhouette_estimate(df, labels, sample_size=5000, seed=42).collect()}
    for k in exact:
        assert 5000 <= est[k][1] < 6000
        assert abs(est[k][0] - exact[k]) < 0.03


def test_empty_cluster_is_relocated(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 2))
    features = _points(spark, x).drop("L")
    moments = clustering.feature_moments(features)
    points = clustering._scaled_points(features, moments, list(CLUSTER_FEATURES))
    km = clustering.BatchedKMeans(points, [(3, 1)])
    # A start with one centre far from every point: it gets no members.
    km.centers = {0: np.array([[0.0] * 7, [0.1] + [0.0] * 6, [1000.0] * 7])}
    km.iterate()
    z = np.stack(points.toPandas()["x"].to_numpy())
    labels = ((z[:, None, :] - km.centers[0][None]) ** 2).sum(-1).argmin(1)
    assert len(set(labels)) == 3


def test_distance_sums_come_once_per_point(spark):
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(100, 3)), 3, axis=0)
    labels = np.repeat(np.arange(100) % 4, 3)
    points = clustering._labelled(_points(spark, x, labels), {4: F.col("L")}, list(CLUSTER_FEATURES))
    sums = clustering._all_sums(points, [4], block_size=40).toPandas()
    assert len(sums) == 300 * 4 and (sums.groupby("CustomerID")["N"].sum() == 300).all()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    for c in range(4):
        got = sums[sums.C == c].sort_values("CustomerID")["S"].to_numpy()
        assert np.allclose(got, d[:, labels == c].sum(axis=1), rtol=1e-10)


def test_silhouette_of_copies_only_is_zero(spark):
    df = _points(spark, [[0.1, 0.7]] * 30, labels=[i % 2 for i in range(30)])
    assert clustering.silhouette_by_k(df, {2: F.col("L")}).first()["Silhouette"] == 0.0


def test_a_round_of_many_fits_sums_up_the_nearest_points_in_little_memory():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 4, (40_000, 7)).astype(float)  # whole numbers, so that many points lie between two centres
    marks = rng.integers(0, 1 << 24, len(x))
    ks = np.array([10, 10, 3, 2])
    centers = np.zeros((4, 10, 7))
    for fit, k in enumerate(ks):
        centers[fit, :k] = x[rng.choice(len(x), k, replace=False)]
    tracemalloc.start()
    sums, counts = clustering._lloyd_sums(centers, ks, x, marks)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2_000_000  # 40,000 distances to ten centres alone take 3.2 MB
    for fit, k in enumerate(ks):
        d = np.stack([((x - c) ** 2).sum(axis=1) for c in centers[fit, :k]])
        label = d.argmin(axis=0)
        for j in range(k):
            own = label == j
            assert counts[fit, j].tolist() == [own.sum(), marks[own].sum()]
            assert sums[fit, j].tolist() == [*x[own].sum(axis=0), d[j, own].sum()]
