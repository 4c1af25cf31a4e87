"""Customer clustering: standardization, k-means with restarts, silhouette.

* Standardization uses the population deviation and centres the data (the
  MLlib scaler uses the sample deviation and does not centre by default),
  so the moments are computed with one aggregation and applied as plain
  column arithmetic.  The moments travel with the fitted model as a
  ``SQLTransformer`` stage, so new customers are scaled identically.
* K-means runs every restart of every k together: each Lloyd round is a
  single pass over the cached points that advances all unfinished fits,
  instead of one pass per fit; the restart with least within-cluster sum
  of squares is kept.  The centroids are stored as a SQL stage, so
  labelling new customers is a plain projection.
* The silhouette uses plain (not squared) Euclidean distances, which do not
  decompose into per-cluster sums, so it is computed over blocks of points:
  each task holds one block, reads all the others past it, builds the
  distances with NumPy and emits only per-point, per-cluster distance sums.
  No pair of points is ever materialised as a row, each task holds two
  bounded blocks, and what is shuffled grows with the points, not the pairs.
"""

from __future__ import annotations

import math
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.schemas import CLUSTER_FEATURES
from basketry.session import saved

DEFAULT_KS = tuple(range(2, 11))
DEFAULT_RESTARTS = 10
DEFAULT_SEED = 42
MAX_ROUNDS = 300
SCALED_PREFIX = "z_"


# --- standardization ------------------------------------------------------

def feature_moments(features: DataFrame, cols=CLUSTER_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (one pass)."""
    row = features.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def _lit(x: float | None) -> str:
    # A double literal that parses back to the same bits.
    return "0.0D" if x is None or not math.isfinite(x) else f"{float(x)!r}D"


def scaled_expression(col: str, mean: float | None, std: float | None) -> str:
    """SQL for (x - mean) / std, or 0 when the deviation is 0."""
    if mean is None or std is None or std == 0 or not math.isfinite(std):
        return "0.0D"
    return f"(CAST(`{col}` AS DOUBLE) - {_lit(mean)}) / {_lit(std)}"


def scaler_stage(moments: dict[str, tuple[float, float]], prefix: str = SCALED_PREFIX) -> SQLTransformer:
    """A pipeline stage adding ``z_<col>`` columns with stored moments."""
    cols = ", ".join(f"{scaled_expression(c, *moments[c])} AS `{prefix}{c}`" for c in moments)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def standardize(features: DataFrame, cols=CLUSTER_FEATURES, moments=None) -> DataFrame:
    """CustomerID and the z-score of each column over all customers."""
    if moments is None:
        moments = feature_moments(features, cols)
    return features.select(
        "CustomerID",
        *[F.expr(scaled_expression(c, *moments[c])).alias(c) for c in cols])


# --- k-means ----------------------------------------------------------------

def restart_seeds(restarts: int = DEFAULT_RESTARTS, seed: int = DEFAULT_SEED) -> list[int]:
    """Seeds of the restarts: ``seed``, ``seed + 1``, ..."""
    return [seed + r for r in range(restarts)]


def _uniform(ids: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Uniforms in (0, 1) from a hash of (id, seed, step): partition-independent."""
    with np.errstate(over="ignore"):
        z = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        z ^= np.uint64((seed * 1_000_003 + step) & 0xFFFFFFFFFFFFFFFF) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    return (z >> np.uint64(11)).astype(np.float64) / float(1 << 53) + 0.5 / float(1 << 53)


def _points_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Customer ids, and their coordinates as one matrix over the batch's own memory."""
    return batch["CustomerID"].to_numpy(), batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distance of every centre in ``c`` (rows) to every point in ``x`` (columns).

    One dimension at a time, so that each operation runs along many points.
    """
    d, diff = np.zeros((len(c), len(x))), np.empty((len(c), len(x)))
    for xs, cs in zip(np.ascontiguousarray(x.T), c.T):
        np.subtract(xs, cs[:, None], out=diff)
        d += np.multiply(diff, diff, out=diff)
    return d


def _lloyd_sums(centers: np.ndarray, ks: np.ndarray, x: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the points nearest to each centre, for many fits at once.

    ``centers`` has a row of centres for each fit, of which the first ``ks`` count;
    fits come in descending order of ``ks``.  Returns for each fit and centre the
    sums of the coordinates and squared distances, and the points' number and
    sum of ``marks``.
    """
    fits, most, dims = centers.shape
    sums, counts = np.zeros((fits, most, dims + 1)), np.zeros((fits, most, 2), np.int64)
    for t in range(0, len(x), _STRIDE):
        part = x[t:t + _STRIDE]
        nearest, label = np.full((fits, len(part)), np.inf), np.zeros((fits, len(part)), np.int16)
        for j in range(most):
            n = int((ks > j).sum())
            d = _sq_dist(part, centers[:n, j])
            # Labels only rise, so the larger one is the later one.
            np.maximum(label[:n], (d < nearest[:n]) * np.int16(j), out=label[:n])
            np.minimum(nearest[:n], d, out=nearest[:n])
        # Marks have 24 bits, so their sums over a stretch are exact as doubles.
        columns = np.column_stack([part, np.ones(len(part)), marks[t:t + _STRIDE]])
        for j in range(most):
            n = int((ks > j).sum())
            own = (label[:n] == j).astype(float)
            added = own @ columns
            sums[:n, j, :dims] += added[:, :dims]
            sums[:n, j, dims] += np.einsum("ij,ij->i", own, nearest[:n])
            counts[:n, j] += added[:, dims:].astype(np.int64)
    return sums, counts


#: So many points are compared with all centres at a time, which keeps the distances in the processor's cache.
_STRIDE = 512

SEED_SCHEMA = "fit long, key double, x array<double>"
STEP_SCHEMA = "fit long, cluster long, n long, members long, s array<double>, sse double"


class BatchedKMeans:
    """Many k-means fits (several k, several seeds) advanced together.

    Every round is one pass over the points: each task assigns its points
    for every unfinished fit, using the current centres shipped with the
    task (at most a few hundred small vectors), and returns per-cluster
    sums and counts, which are reduced by ordinary aggregation.  A fit stops
    when no assignment changes, by a checksum of each cluster's members, or
    after ``max_rounds`` rounds; a centre that loses all its points moves to
    the point farthest from its nearest centre.  Seeding is k-means++: each next centre is
    drawn with probability proportional to the squared distance to the
    nearest chosen one, by exponential keys on hashed uniforms, so a seed
    gives the same draw whatever the partitioning.
    """

    def __init__(self, points: DataFrame, fits: list[tuple[int, int]], max_rounds: int = MAX_ROUNDS):
        self.points = points.select("CustomerID", "x")
        self.fits = fits
        self.max_rounds = max_rounds
        self.centers: dict[int, np.ndarray] = {}
        self.rounds = {i: 0 for i in range(len(fits))}
        self.inertia: dict[int, float] = {}

    def _seed(self):
        fits = self.fits
        kmax = max(k for k, _ in fits)
        chosen: dict[int, list[np.ndarray]] = {i: [] for i in range(len(fits))}
        for step in range(kmax):
            active = [i for i, (k, _) in enumerate(fits) if k > step]
            current = {i: np.array(chosen[i]) for i in active}

            def pick(batches, active=active, current=current, step=step):
                best: dict[int, tuple[float, np.ndarray]] = {}
                for batch in filter(len, batches):
                    ids, x = _points_arrays(batch)
                    for i in active:
                        u = _uniform(ids, fits[i][1], step)
                        if step == 0:
                            w = np.ones(len(x))
                        else:
                            w = _sq_dist(x, current[i]).min(axis=0)
                        with np.errstate(divide="ignore"):
                            key = np.where(w > 0, np.log(u) / np.where(w > 0, w, 1.0), -np.inf)
                        j = int(np.argmax(key))
                        if key[j] > -np.inf and (i not in best or key[j] > best[i][0]):
                            best[i] = (float(key[j]), x[j])
                if best:
                    yield pa.RecordBatch.from_pydict({"fit": list(best), "key": [b[0] for b in best.values()],
                                                      "x": [b[1].tolist() for b in best.values()]})

            rows = (self.points.mapInArrow(pick, SEED_SCHEMA)
                    .groupBy("fit").agg(F.max_by("x", "key").alias("x")).collect())
            for r in rows:
                chosen[r["fit"]].append(np.array(r["x"]))
        # A fit with fewer distinct points than k keeps the centres it found.
        self.centers = {i: np.array(c) for i, c in chosen.items()}

    def _step(self, active: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
        dims = next(iter(self.centers.values())).shape[1]
        order = sorted(active, key=lambda i: -len(self.centers[i]))
        ks = np.array([len(self.centers[i]) for i in order])
        centers = np.zeros((len(order), ks[0], dims))
        for at, i in enumerate(order):
            centers[at, :ks[at]] = self.centers[i]

        def assign(batches):
            # One set of sums per task, whatever its number of batches.
            sums, counts = 0.0, 0
            for batch in filter(len, batches):
                ids, x = _points_arrays(batch)
                more = _lloyd_sums(centers, ks, x, (_uniform(ids, 0, 0) * (1 << 24)).astype(np.int64))
                sums, counts = sums + more[0], counts + more[1]
            if isinstance(counts, np.ndarray):
                fit, cluster = np.nonzero(np.arange(ks[0]) < ks[:, None])
                sums, counts = sums[fit, cluster], counts[fit, cluster]
                yield pa.RecordBatch.from_pydict({"fit": np.array(order)[fit], "cluster": cluster, "n": counts[:, 0], "members": counts[:, 1],
                                                  "s": sums[:, :-1].tolist(), "sse": sums[:, -1]})

        sums = [F.sum(F.col("s")[d]).alias(f"s{d}") for d in range(dims)]
        rows = (self.points.mapInArrow(assign, STEP_SCHEMA)
                .groupBy("fit", "cluster").agg(F.sum("n").alias("n"), F.sum("members").alias("members"), F.sum("sse").alias("sse"), *sums)
                .collect())
        result: dict[int, tuple[np.ndarray, np.ndarray, float]] = {}
        for i in active:
            k, d = self.centers[i].shape
            result[i] = (np.zeros((k, d)), np.zeros(k), 0.0)
        self.members = {i: {} for i in active}
        for r in rows:
            self.members[r["fit"]][r["cluster"]] = (r["n"], r["members"])
            sums_i, counts_i, sse_i = result[r["fit"]]
            sums_i[r["cluster"]] = [r[f"s{d}"] for d in range(dims)]
            counts_i[r["cluster"]] = r["n"]
            result[r["fit"]] = (sums_i, counts_i, sse_i + r["sse"])
        return result

    def _farthest(self, wanted: dict[int, int]) -> dict[int, list[np.ndarray]]:
        """Per fit, the ``wanted[fit]`` points farthest from their nearest centre."""
        centers = {i: self.centers[i] for i in wanted}

        def far(batches):
            for batch in filter(len, batches):
                _, x = _points_arrays(batch)
                out_fit, out_d, out_x = [], [], []
                for i, c in centers.items():
                    d = _sq_dist(x, c).min(axis=0)
                    for j in np.argsort(-d, kind="stable")[: wanted[i]]:
                        out_fit.append(i)
                        out_d.append(float(d[j]))
                        out_x.append(x[j].tolist())
                if out_fit:
                    yield pa.RecordBatch.from_pydict({"fit": out_fit, "key": out_d, "x": out_x})

        most = max(wanted.values())
        rank = F.row_number().over(Window.partitionBy("fit").orderBy(F.desc("key")))
        rows = self.points.mapInArrow(far, SEED_SCHEMA).withColumn("rank", rank).where(F.col("rank") <= most).collect()
        picked: dict[int, list[np.ndarray]] = {i: [] for i in wanted}
        for r in sorted(rows, key=lambda r: -r["key"]):
            if len(picked[r["fit"]]) < wanted[r["fit"]] and r["key"] > 0:
                picked[r["fit"]].append(np.array(r["x"]))
        return picked

    def fit(self) -> "BatchedKMeans":
        self._seed()
        return self.iterate()

    def iterate(self) -> "BatchedKMeans":
        """Lloyd rounds from the current centres until every fit settles.

        A centre left without points moves to the point farthest from its
        nearest centre, so every cluster keeps a member while the data has
        at least k distinct points.
        """
        active = list(range(len(self.fits)))
        before: dict[int, dict] = {}
        while active:
            stats = self._step(active)
            still = []
            empty = {i: int((stats[i][1] == 0).sum()) for i in active
                     if self.rounds[i] < self.max_rounds and (stats[i][1] == 0).any()}
            far = self._farthest(empty) if empty else {}
            for i in active:
                sums, counts, sse = stats[i]
                if self.rounds[i] >= self.max_rounds:
                    self.inertia[i] = sse
                    continue
                old = self.centers[i]
                new = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], old)
                for j, point in zip(np.flatnonzero(counts == 0), far.get(i, [])):
                    new[j] = point
                self.rounds[i] += 1
                # Sums of doubles vary with the order of addition, assignments do not.
                if self.members[i] == before.get(i) and i not in far:
                    self.inertia[i] = sse
                else:
                    self.centers[i] = new
                    still.append(i)
            before = self.members
            active = still
        return self


def centroid_stage(centers: np.ndarray, cols, prefix: str = SCALED_PREFIX,
                   out: str = "Cluster") -> SQLTransformer:
    """A pipeline stage labelling rows with the nearest centre (lowest on ties)."""
    dists = []
    for c in centers:
        terms = " + ".join(f"POW(`{prefix}{col}` - {_lit(v)}, 2)" for col, v in zip(cols, c))
        dists.append(f"({terms})")
    arr = f"array({', '.join(dists)})"
    return SQLTransformer(statement=(
        f"SELECT *, CAST(array_position({arr}, array_min({arr})) - 1 AS INT) AS `{out}` FROM __THIS__"))


def clustering_model(moments, centers: np.ndarray, cols=CLUSTER_FEATURES) -> PipelineModel:
    """Scaler moments and centroids as one reusable model of two SQL stages."""
    return PipelineModel(stages=[scaler_stage({c: moments[c] for c in cols}),
                                 centroid_stage(centers, list(cols))])


def assign_clusters(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Features plus ``Cluster`` from a stored model, without refitting."""
    out = model.transform(features)
    return out.select(*features.columns, F.col("Cluster").cast("int").alias("Cluster"))


def _scaled_points(features: DataFrame, moments, cols) -> DataFrame:
    scaled = scaler_stage(moments).transform(features.select("CustomerID", *cols))
    points = scaled.select("CustomerID", F.array(*[F.col(f"{SCALED_PREFIX}{c}") for c in cols]).alias("x"))
    return _reliable(points)


def kmeans_restarts(features: DataFrame, k: int = 8, restarts: int = DEFAULT_RESTARTS,
                    seed: int = DEFAULT_SEED, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Restart, Inertia, Iterations and Kept for seeded restarts at one k."""
    cols = list(CLUSTER_FEATURES)
    points = _scaled_points(features, feature_moments(features, cols), cols)
    try:
        km = BatchedKMeans(points, [(k, s) for s in restart_seeds(restarts, seed)], max_rounds).fit()
    finally:
        points.unpersist()
    rows = [(i + 1, float(km.inertia[i]), int(km.rounds[i])) for i in range(restarts)]
    best = min(rows, key=lambda t: (t[1], t[0]))[0]
    return features.sparkSession.createDataFrame(
        [(r, cost, it, r == best) for r, cost, it in rows],
        "Restart int, Inertia double, Iterations int, Kept boolean")


def sweep(features: DataFrame, ks=DEFAULT_KS, restarts: int = DEFAULT_RESTARTS,
          seed: int = DEFAULT_SEED, max_rounds: int = MAX_ROUNDS, block_size: int = 2048,
          sample_size: int | None = None):
    """Fit every k with restarts in one batched run, score each by silhouette.

    Returns ``(table, chosen_k, models)`` where ``table`` has one row per k
    (K, Inertia, Silhouette, Chosen) and ``models`` maps k to its pipeline.
    The chosen k has the highest silhouette, the smaller k on ties.  The
    silhouette is exact over all pairs, whose number grows with the square of
    the customers; with ``sample_size`` a seeded sample of at least so many
    customers is scored against all of them instead.
    """
    spark = features.sparkSession
    cols = list(CLUSTER_FEATURES)
    moments = feature_moments(features, cols)
    points = _scaled_points(features, moments, cols)
    try:
        fits = [(k, s) for k in ks for s in restart_seeds(restarts, seed)]
        km = BatchedKMeans(points, fits, max_rounds).fit()
        best: dict[int, int] = {}
        for i, (k, s) in enumerate(fits):
            if k not in best or (km.inertia[i], s) < (km.inertia[best[k]], fits[best[k]][1]):
                best[k] = i
        models = {k: clustering_model(moments, km.centers[best[k]], cols) for k in ks}
        labelled = scaler_stage(moments).transform(features.select("CustomerID", *cols))
        for k in ks:
            labelled = centroid_stage(km.centers[best[k]], cols, out=f"L{k}").transform(labelled)
        labelled_points = labelled.select(
            "CustomerID", F.array(*[F.col(f"{SCALED_PREFIX}{c}") for c in cols]).alias("x"),
            F.array(*[F.col(f"L{k}") for k in ks]).alias("labels"))
        sums = (_sample_sums(sample_points(labelled_points, sample_size, seed).toPandas(), labelled_points, list(ks))
                if sample_size else _all_sums(labelled_points, list(ks), block_size))
        sil = _silhouette(sums).collect()
        scores = {r["K"]: r["Silhouette"] for r in sil}
        chosen = max(ks, key=lambda k: (scores.get(k, -2.0), -k))
        table = spark.createDataFrame(
            [(k, float(km.inertia[best[k]]), scores.get(k), k == chosen) for k in ks],
            "K int, Inertia double, Silhouette double, Chosen boolean")
        return table, chosen, models
    finally:
        points.unpersist()


def _reliable(df: DataFrame) -> DataFrame:
    # Cached for the many passes of the fits; a lost executor only costs a
    # recomputation from the (short) lineage.
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# --- silhouette ---------------------------------------------------------------

def _labelled(points: DataFrame, labels: dict[int, Column], cols) -> DataFrame:
    ks = sorted(labels)
    return points.select(
        "CustomerID",
        F.array(*[F.col(c).cast("double") for c in cols]).alias("x"),
        F.array(*[labels[k].cast("int") for k in ks]).alias("labels"))


def _distances(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``q`` to every row of ``r``.

    Squares are expanded into one matrix product.  Where two points are so
    near that this would cancel digits, their differences are squared instead.
    """
    norms = (q * q).sum(axis=1)
    d = np.column_stack([q * -2.0, norms, np.ones(len(q))]) @ np.column_stack([r, np.ones(len(r)), (r * r).sum(axis=1)]).T
    i, j = np.divmod(np.flatnonzero(d <= 1e-5 * norms[:, None]), len(r))
    diff = q[i] - r[j]
    d[i, j] = (diff * diff).sum(axis=1)
    return np.sqrt(d, out=d)


def _cluster_sums(ks: list[int], qx: np.ndarray, rx: np.ndarray, rl: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance sums of the points ``qx`` to every cluster of ``rx`` for every k, side by side, and the clusters' sizes."""
    offsets = np.cumsum([0] + ks)
    sums, counts = np.zeros((len(qx), offsets[-1])), np.zeros(offsets[-1], np.int64)
    for t in range(0, len(rx), 1024):
        x, labels = rx[t:t + 1024], rl[t:t + 1024]
        onehot = np.zeros((len(x), offsets[-1]))
        onehot[np.arange(len(x))[:, None], offsets[:-1] + labels] = 1.0
        counts += onehot.sum(axis=0).astype(np.int64)
        for s in range(0, len(qx), 128):
            sums[s:s + 128] += _distances(qx[s:s + 128], x) @ onehot
    return sums, counts


def _sum_rows(ids: np.ndarray, ql: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per point, with its sums over all clusters of every k side by side."""
    def lists(a):
        return pa.ListArray.from_arrays(np.arange(0, a.size + 1, a.shape[1], dtype=np.int32), np.ascontiguousarray(a).reshape(-1))

    return pa.RecordBatch.from_pydict({"CustomerID": ids, "Own": lists(ql.astype(np.int32)), "S": lists(sums),
                                       "N": lists(np.tile(counts, (len(ids), 1)))})


def _per_cluster(sums: DataFrame, ks: list[int]) -> DataFrame:
    """One row per point, k and cluster.

    The points are dealt out by customer before their sums are taken apart,
    which serves all later groupings.
    """
    at = [(i, k, c) for i, k in enumerate(ks) for c in range(k)]
    rows = F.array(*[F.struct(F.lit(k).alias("K"), F.lit(c).alias("C"), F.get("Own", F.lit(i)).alias("Own"), F.get("S", F.lit(j)).alias("S"),
                              F.get("N", F.lit(j)).alias("N")) for j, (i, k, c) in enumerate(at)])
    return sums.repartition("CustomerID").select("CustomerID", F.inline(rows))


SUMS_SCHEMA = "CustomerID long, Own array<int>, S array<double>, N array<long>"
BLOCK_SCHEMA = "ids binary, x binary, labels binary"
#: So many points are read at a time from the side that every block is compared with.
_STRETCH = 1 << 16


def _labelled_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, coordinates and labels of a batch of points."""
    return (*_points_arrays(batch), batch["labels"].flatten().to_numpy().reshape(len(batch), -1))


def _blocks(points: DataFrame, size: int, n: int) -> DataFrame:
    """The points in partitions of about ``size``, one row for each Arrow batch of them."""
    def pack(batches):
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pydict({
                name: [np.ascontiguousarray(a).tobytes()] for name, a in zip(("ids", "x", "labels"), _labelled_arrays(batch))},
                schema=pa.schema([(name, pa.binary()) for name in ("ids", "x", "labels")]))

    return points.select("CustomerID", "x", "labels").repartition(max(1, math.ceil(n / size))).mapInArrow(pack, BLOCK_SCHEMA)


def _all_sums(points: DataFrame, ks: list[int], block_size: int) -> DataFrame:
    """Distance sums of every point to every cluster.

    Each task holds one block of points, reads all points past it and returns
    one set of sums, so neither the points nor the sums are copied for every
    pair of blocks.
    """
    n = points.count()
    queries = _blocks(points, block_size, n)
    others = saved(_blocks(points, _STRETCH, n)).select(F.col("x").alias("other_x"), F.col("labels").alias("other_labels"))
    pairs = queries.crossJoin(others.hint("shuffle_replicate_nl")).coalesce(max(1, math.ceil(n / block_size)))

    def run(batches):
        held = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = row["ids"], row["x"], row["labels"]
            if block != held:
                if held is not None:
                    yield _sum_rows(ids, ql, sums, counts)
                held, ids = block, np.frombuffer(block[0], np.int64)
                qx, ql = np.frombuffer(block[1]).reshape(len(ids), -1), np.frombuffer(block[2], np.int32).reshape(len(ids), -1)
                sums, counts = 0.0, 0
            more = _cluster_sums(ks, qx, np.frombuffer(row["other_x"]).reshape(-1, qx.shape[1]),
                                 np.frombuffer(row["other_labels"], np.int32).reshape(-1, len(ks)))
            sums, counts = sums + more[0], counts + more[1]
        if held is not None:
            yield _sum_rows(ids, ql, sums, counts)

    return _per_cluster(pairs.mapInArrow(run, SUMS_SCHEMA), ks)


def _sample_sums(sample: pd.DataFrame, points: DataFrame, ks: list[int]) -> DataFrame:
    """Distance sums of the sampled points to every cluster, in one pass with one set of sums per task."""
    ids = sample["CustomerID"].to_numpy()
    qx, ql = (np.array(sample[c].tolist(), kind).reshape(len(sample), -1) for c, kind in (("x", np.float64), ("labels", np.int64)))

    def run(batches):
        sums = None
        for batch in filter(len, batches):
            _, x, labels = _labelled_arrays(batch)
            more = _cluster_sums(ks, qx, x, labels)
            sums = more if sums is None else (sums[0] + more[0], sums[1] + more[1])
        if sums is not None and len(ids):
            yield _sum_rows(ids, ql, *sums)

    return _per_cluster(points.select("CustomerID", "x", "labels").mapInArrow(run, SUMS_SCHEMA), ks)


def _silhouette(sums: DataFrame) -> DataFrame:
    """Per k: mean silhouette of the points whose distance sums are given, and their number."""
    per_cluster = sums.groupBy("CustomerID", "K", "Own", "C").agg(
        F.sum("S").alias("S"), F.sum("N").alias("N"))
    own = F.col("C") == F.col("Own")
    per_point = per_cluster.groupBy("CustomerID", "K").agg(
        F.max(F.when(own, F.col("N"))).alias("own_n"),
        F.max(F.when(own & (F.col("N") > 1), F.col("S") / (F.col("N") - 1))).alias("a"),
        F.min(F.when(~own & (F.col("N") > 0), F.col("S") / F.col("N"))).alias("b"),
    )
    big = F.greatest("a", "b")
    s = (F.when((F.col("own_n") <= 1) | F.col("b").isNull(), F.lit(0.0))
         .when(big == 0, F.lit(0.0)).otherwise((F.col("b") - F.col("a")) / big))
    return per_point.groupBy("K").agg(F.avg(s).alias("Silhouette"),
                                      F.count(F.lit(1)).alias("Scored"))


def silhouette_by_k(points: DataFrame, labels: dict[int, Column], cols=CLUSTER_FEATURES,
                    block_size: int = 2048) -> DataFrame:
    """Exact mean silhouette over all points for each labelling (K, Silhouette)."""
    ks = sorted(labels)
    lab = saved(_labelled(points, labels, cols))
    return _silhouette(_all_sums(lab, ks, block_size)).select(F.col("K").cast("int"), "Silhouette")


def sample_points(points: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """At least ``sample_size`` points (all if fewer) by a seeded hash rule.

    The rule looks only at CustomerID and the seed, never at the labels, so
    small clusters are sampled at the same rate as large ones.
    """
    n = points.count()
    if n <= sample_size:
        return points
    frac = min(1.0, (sample_size + 4 * math.sqrt(sample_size)) / n)
    u = (F.pmod(F.xxhash64(F.lit(seed), "CustomerID"), F.lit(1 << 30)) / float(1 << 30))
    while True:
        chosen = points.where(u < frac)
        if frac >= 1.0 or chosen.count() >= sample_size:
            return chosen
        frac = min(1.0, frac * 1.25)


def silhouette_estimate(points: DataFrame, labels: dict[int, Column], sample_size: int = 5000,
                        seed: int = DEFAULT_SEED, cols=CLUSTER_FEATURES) -> DataFrame:
    """Silhouette by k from sampled points scored against all points.

    Up to ``sample_size`` points every point is scored and the result is
    exact; above it the sampled points are compared with every point of
    every cluster, so small clusters still count fully in the distances.  The
    sample, which ``sample_size`` bounds, goes to every task.
    """
    ks = sorted(labels)
    lab = saved(_labelled(points, labels, cols))
    sample = sample_points(lab, sample_size, seed).toPandas()
    return _silhouette(_sample_sums(sample, lab, ks)).select(F.col("K").cast("int"), "Silhouette", F.col("Scored").cast("long"))
