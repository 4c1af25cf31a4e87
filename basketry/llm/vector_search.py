"""Exact search for the vectors with the largest inner products.

Vectors are grouped into cells around a bounded number of pivots, and a cell
with many vectors into several shards.  A shard keeps its vectors in a ball
tree, which is built once.  No vector in a ball of centre c and radius r has a
larger inner product with q than q.c + |q| r, so a search visits nodes in the
order of that bound and stops when it falls below the k-th best score so far.
A query first searches the shard that it lies in itself.  Its k-th score there
is then shared: the query goes on only to cells whose bound reaches it.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from basketry.llm.tables import saved

_LEAF = 64


class BallTree:
    """Ball tree over integer vectors; halves are split along the widest component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple[int, int, int, int]] = []  # first and last row, then both children or 0
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        rows = np.arange(len(ids))
        if len(ids):
            self._split(rows)
        self.ids, self.vectors = self.ids[rows], self.vectors[rows]

    def _split(self, rows: np.ndarray) -> None:
        waiting = [(0, len(rows), -1, 0)]
        while waiting:
            first, last, parent, side = waiting.pop()
            mine = self.vectors[rows[first:last]].astype(float)
            centre = mine.mean(0)
            number = len(self.nodes)
            self.nodes.append((first, last, 0, 0))
            self.centres.append(centre)
            self.radii.append(float(np.sqrt(((mine - centre) ** 2).sum(1).max())))
            if parent >= 0:
                a, b, *children = self.nodes[parent]
                children[side] = number
                self.nodes[parent] = (a, b, *children)
            if last - first > _LEAF and self.radii[-1] > 0:
                widest = np.argmax(mine.max(0) - mine.min(0))
                half = (last - first) // 2
                rows[first:last] = rows[first:last][np.argpartition(mine[:, widest], half)]
                waiting += [(first, first + half, number, 0), (first + half, last, number, 1)]

    def search(self, query: np.ndarray, k: int, own: int, least: int | None) -> list[tuple[int, int]]:
        """The k best (score, -id) other than ``own``, leaving out scores below ``least``."""
        if not self.nodes:
            return []
        length = float(np.sqrt((query.astype(float) ** 2).sum()))

        def bound(node: int) -> float:
            return float(_upper(query @ self.centres[node], length, self.radii[node]))

        best: list[tuple[int, int]] = []
        queue = [(-bound(0), 0)]
        while queue:
            high, node = heapq.heappop(queue)
            if least is not None and -high < least:
                break
            first, last, left, right = self.nodes[node]
            if left:
                for child in (left, right):
                    heapq.heappush(queue, (-bound(child), child))
                continue
            scores = self.vectors[first:last] @ query
            ids = self.ids[first:last]
            good = (ids != own) if least is None else (ids != own) & (scores >= least)
            if good.any():
                best = heapq.nlargest(k, best + list(zip(scores[good].tolist(), (-ids[good]).tolist())))
                if len(best) == k:
                    least = best[-1][0] if least is None else max(least, best[-1][0])
        return best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of integers; components a vector lacks count as zero."""
    rows = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    return rows


def integer_vectors(vector: Column, scale: float) -> Column:
    """floor(scale x component) as longs; null for a vector with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _upper(products: np.ndarray, lengths: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Bound on the inner products of queries with a ball's vectors, a little above for rounding."""
    bound = products + lengths * radii
    return bound + 1e-12 * np.abs(bound) + 1e-6 * (1 + lengths)


def _nearest_pivot(pivots: np.ndarray):
    """Column function: the pivot (``cell``) nearest to a vector and how far ``away`` it is."""
    @pandas_udf("cell int, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        rows = _matrix(vectors, pivots.shape[1]).astype(float)
        cell = ((pivots ** 2).sum(1) - 2 * rows @ pivots.T).argmin(1)
        return pd.DataFrame({"cell": cell, "away": np.sqrt(((rows - pivots[cell]) ** 2).sum(1))})
    return nearest


def _reached_cells(pivots: np.ndarray, radii: np.ndarray):
    """Column function: the cells that can hold a score of at least ``least`` (null: any score)."""
    @pandas_udf("array<int>")
    def reached(queries: pd.Series, least: pd.Series) -> pd.Series:
        rows = _matrix(queries, pivots.shape[1]).astype(float)
        bounds = _upper(rows @ pivots.T, np.sqrt((rows ** 2).sum(1))[:, None], radii)
        wanted = least.astype(float).fillna(-np.inf).to_numpy()
        return pd.Series([np.flatnonzero((b >= w) & (radii >= 0)).astype(np.int32) for b, w in zip(bounds, wanted)])
    return reached


def _by_cell(numbers: np.ndarray) -> Column:
    """The entry of ``numbers`` for the row's ``cell``."""
    return F.get(F.array(*[F.lit(int(n)) for n in numbers]), F.col("cell"))


def _search(queries: DataFrame, trees: DataFrame, k: int) -> DataFrame:
    """Candidates (query_id, vec_id, score) for each block of queries in each shard it is sent to."""
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            tree = pickle.loads(held["tree"].iloc[0])
            found = [(q, -minus, score) for q, least, v in zip(asked["query_id"], asked["least"], _matrix(asked["query"], tree.vectors.shape[1]))
                     for score, minus in tree.search(v, k, q, None if pd.isna(least) else int(least))]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    shard = ["cell", "part", "block"]
    return (queries.select(*shard, "query_id", "query", "least").groupBy(*shard).cogroup(trees.select(*shard, "tree").groupBy(*shard))
            .applyInPandas(search, "query_id long, vec_id long, score long"))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, shard_rows: int = 8192, block_rows: int = 2048,
                       most_cells: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best other vectors.

    ``vectors`` has a long ``id`` and ``vector``, an array of longs; rows with
    a null in either take no part.  ``is_query`` picks the queries.  Equal
    scores go to the smaller id.  A query never finds rows of its own id.
    Rows that repeat an id count once, with the smallest of their vectors, and
    as a query if any of them is one.
    ``shard_rows`` and ``block_rows`` bound what one task holds.  A tree is
    copied once for every ``block_rows`` queries that reach its cell.  Only
    the pivots and sizes of at most ``most_cells`` cells go to the driver.
    """
    whole = saved(vectors.select("id", "vector", is_query.alias("asked")).where("id is not null and vector is not null")
                  .groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asked").alias("asked")))
    rows, width = whole.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    chosen = whole.orderBy(F.xxhash64("id"), "id").limit(min(most_cells, 1 + rows // shard_rows)).select("vector").collect()
    pivots = _matrix(pd.Series([r[0] for r in chosen] or [[]]), width).astype(float)

    placed = saved(whole.withColumn("at", _nearest_pivot(pivots)("vector")).select("id", "vector", "asked", "at.cell", "at.away"))
    parts, radii = np.zeros(len(pivots), int), np.full(len(pivots), -1.0)  # a cell without vectors has no parts
    for cell, count, away in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("away")).collect():
        parts[cell], radii[cell] = 1 + count // shard_rows, away
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), _by_cell(parts)))

    def plant(held: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree(held["id"].to_numpy(np.int64), _matrix(held["vector"], width))
        return pd.DataFrame({"cell": held["cell"].iloc[:1], "part": held["part"].iloc[:1], "tree": [pickle.dumps(tree)]})

    trees = saved(placed.select("cell", "part", "id", "vector").groupBy("cell", "part").applyInPandas(plant, "cell int, part long, tree binary"))

    queries = placed.where("asked").select(F.col("id").alias("query_id"), F.col("vector").alias("query"), "cell", "part")
    near = saved(_search(queries.withColumns({"least": F.lit(None).cast("long"), "block": F.lit(0)}), trees.withColumn("block", F.lit(0)), k))
    shared = near.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).alias("least"))
    sent = saved(queries.withColumnsRenamed({"cell": "own_cell", "part": "own_part"}).join(shared, "query_id", "left")
                 .withColumn("cells", _reached_cells(pivots, radii)("query", "least")))
    blocks = np.zeros(len(pivots), int)
    for cell, count in sent.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect():
        blocks[cell] = 1 + count // block_rows
    further = (sent.withColumn("cell", F.explode("cells"))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), _by_cell(parts).cast("long") - 1)))
               .where("cell <> own_cell or part <> own_part")
               .withColumn("block", F.pmod(F.xxhash64("query_id"), _by_cell(blocks))))
    copies = (trees.where(_by_cell(blocks) > 0)
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), _by_cell(blocks).cast("long") - 1))))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (near.union(_search(further, copies, k)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
