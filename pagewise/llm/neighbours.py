"""Exact search for the vectors with the highest inner products.

The search is a Voronoi join.  Pivots, one for each 2,000 queries, cut the
space into cells, and every vector belongs to the cell of its nearest pivot.
From the summary of the cells (size and radius) follows, for the queries of
each cell, a score that at least k vectors are sure to reach.  A vector is
copied to the queries of a cell only if its own bound reaches that score.
Queries and vectors then meet in blocks, and each block returns its best k for
each query.

Bounds: for a query q at most R from pivot p, and any vector x,
    q.x <= p.x + R|x|,    and for x at most r from pivot s,
    q.x >= p.s - |p|r - R|s| - Rr.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pagewise.session import materialize

QUERIES_PER_PIVOT = 2000
ROWS_PER_BLOCK = 16_384
LEAST_BLOCKS = 16
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0 ** 52


def scaled_vectors(rows: DataFrame, factor: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``factor``, rounded down.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    number = lambda x: F.floor(x.cast("double") * factor)
    return (rows.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long"), F.transform("embedding", number).alias("vector")))


def _matrix(vectors, width: int = 0) -> np.ndarray:
    """One row per vector of little-endian 64-bit numbers; missing ends are zero."""
    width = max([width, *(len(v) // 8 for v in vectors)])
    if all(len(v) == 8 * width for v in vectors):
        return np.frombuffer(b"".join(vectors), "<i8").reshape(len(vectors), width)
    return np.array([np.pad(np.frombuffer(v, "<i8"), (0, width - len(v) // 8)) for v in vectors])


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` and ``b``, as whole numbers."""
    a, b = _same_width(a, b)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(object) @ b.T.astype(object)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest products of each query, without the query's own id."""
    order = np.argsort(ids, kind="stable")
    ids, scores = ids[order], inner_products(queries, vectors[order])
    # One number sorts by score, then by the smaller id.
    ranks = scores.astype(object) * len(ids) if float(np.abs(scores).max(initial=0)) * len(ids) > 2 ** 62 \
        else scores * len(ids)
    ranks = np.arange(len(ids)) - ranks
    own = query_ids[:, None] == ids[None, :]
    ranks[own] = ranks.max(initial=0) + 1
    best = (np.argpartition(ranks, k - 1, axis=1)[:, :k] if ranks.dtype != object and k < len(ids)
            else np.argsort(ranks, axis=1)[:, :k])
    row = np.repeat(np.arange(len(query_ids)), best.shape[1])
    found = pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[best.ravel()],
                          "score": scores[row, best.ravel()]})
    return found[~own[row, best.ravel()]]


def _sure_scores(cells: list, pivots: np.ndarray, k: int) -> dict[int, float]:
    """For the queries of each cell, a score that ``k`` other vectors reach."""
    lengths, products = np.linalg.norm(pivots, axis=1), pivots @ pivots.T
    radius = np.array([c["radius"] for c in cells])
    index, count = np.array([c["cell"] for c in cells]), np.array([c["n"] for c in cells])
    sure = {}
    for c in cells:
        if c["queries"]:
            own, far = c["cell"], c["query_radius"]
            least = products[own, index] - lengths[own] * radius - far * lengths[index] - far * radius
            order = np.argsort(-least)
            enough = np.searchsorted(np.cumsum(count[order]), k + 1)
            sure[own] = float(least[order[enough]]) if enough < len(order) else -np.inf
    return sure


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the best ``k``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers); the rows
    where ``is_query`` holds are the queries.  Every row but those with the
    query's own id is a candidate.  Equal scores are ranked by the smaller
    vec_id; a query with fewer candidates has fewer rows.
    """

    def packed(batches):
        for batch in batches:
            yield pd.DataFrame({"vec_id": batch["vec_id"], "is_query": batch["is_query"],
                                "vector": [np.asarray(v, "<i8").tobytes() for v in batch["vector"]]})

    rows = materialize(vectors.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("is_query"), "vector")
                       .mapInPandas(packed, "vec_id long, is_query boolean, vector binary"))
    total, asked = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    schema = "query_id long, vec_id long, score long"
    ranking = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: (found.withColumn("rank", F.row_number().over(ranking))
                            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
    if not asked:
        return ranked(rows.sparkSession.createDataFrame([], schema))

    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(-(-asked // QUERIES_PER_PIVOT))
    pivots = _matrix([bytes(r["vector"]) for r in chosen.select("vector").collect()]).astype(np.float64)

    def assigned(batches):
        for batch in batches:
            points, centres = _same_width(_matrix(list(batch["vector"])).astype(np.float64), pivots)
            squares = ((points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T
                       + (centres ** 2).sum(axis=1)[None, :])
            cell = squares.argmin(axis=1)
            distance = np.linalg.norm(points - centres[cell], axis=1)
            yield batch.assign(cell=cell.astype(np.int32), distance=distance)

    placed = materialize(rows.mapInPandas(
        assigned, "vec_id long, is_query boolean, vector binary, cell int, distance double"))
    query_distance = F.when(F.col("is_query"), F.col("distance"))
    cells = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("distance").alias("radius"), F.count(query_distance).alias("queries"),
        F.coalesce(F.max(query_distance), F.lit(0.0)).alias("query_radius")).collect()
    sure = _sure_scores(cells, pivots, k)
    blocks = max(LEAST_BLOCKS, -(-total // ROWS_PER_BLOCK))
    # A cell with very many queries is dealt into parts, each a group of its own.
    groups = [(c["cell"], part, c["query_radius"], sure[c["cell"]]) for c in cells if c["queries"]
              for part in range(-(-c["queries"] // (2 * QUERIES_PER_PIVOT)))]
    parts = {c["cell"]: -(-c["queries"] // (2 * QUERIES_PER_PIVOT)) for c in cells if c["queries"]}

    def needed(batches):
        for batch in batches:
            points, centres = _same_width(_matrix(list(batch["vector"])).astype(np.float64), pivots)
            lengths = np.linalg.norm(points, axis=1)
            for cell, part, radius, least in groups:
                most = points @ centres[cell] + radius * lengths
                near = most >= least - 1e-6 * (1 + abs(least))
                if near.any():
                    yield batch.loc[near, ["vec_id", "vector"]].assign(cell=cell, part=part)

    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block")
    data = placed.select("vec_id", "vector").mapInPandas(
        needed, "vec_id long, vector binary, cell int, part int").select("*", block)

    def dealt(batches):
        for batch in batches:
            part = [int(v) // 7 % parts[c] for v, c in zip(batch["vec_id"], batch["cell"])]
            yield batch.assign(part=np.array(part, np.int32))

    queries = (placed.where("is_query").select("vec_id", "vector", "cell")
               .mapInPandas(dealt, "vec_id long, vector binary, cell int, part int")
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))

    def solve(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        return best_of_block(asked["vec_id"].to_numpy(), _matrix(list(asked["vector"])),
                             given["vec_id"].to_numpy(), _matrix(list(given["vector"])), k)

    group = ["cell", "part", "block"]
    return ranked(queries.groupBy(*group).cogroup(data.groupBy(*group)).applyInPandas(solve, schema))
