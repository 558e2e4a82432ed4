"""Exact top-k inner products by pivot-table elimination.

Every vector's distances to a set of pivots are computed once.  By the triangle
inequality they bound its distance to a query from below, and so its score from
above.  Candidates are scored in order of that bound until no bound reaches the
k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.tables import settled
from demandlake.session import scratch_folder

SCALE = 1024
PIVOTS = 24
PIVOT_SAMPLE = 2000
"""Pivots are picked far from each other out of so many vectors, lowest hash of the id first."""

QUERY_BLOCK = 4096
"""Queries that meet the vectors in one pass."""

ROWS, STEP = 4096, 512
_EXACT = 2.0**53


def scaled(vector: Column) -> Column:
    """``floor(1024 * x)`` of each component, or null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled with zeros to a common width."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    length = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), length), np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)] = values
    return out


def far_apart(x: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows, each the farthest from those before it."""
    chosen, near = [0], np.full(len(x), np.inf)
    while len(chosen) < min(count, len(x)):
        near = np.minimum(near, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(near.argmax()))
    return x[chosen]


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * x @ pivots.T, 0))


def _dots(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held to the range of 64 bits."""
    if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] < _EXACT:
        return (x @ q).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(row, q, strict=True)) for row in x]
    return np.array([min(max(v, -(2**63)), 2**63 - 1) for v in whole], np.int64)


def _search(k: int, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray):
    """A task's function: the best ``k`` of its vectors for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_pivots, norm = _distances(queries, pivots), (queries**2).sum(axis=1)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                own, x = part.column("vec").to_numpy(), _matrix(part.column("x"), queries.shape[1])
                table, square = _distances(x, pivots), (x**2).sum(axis=1)
                for i, q in enumerate(queries):
                    apart = np.abs(table - to_pivots[i]).max(axis=1)
                    # Half a unit and a relative margin cover the rounding of the distances.
                    bound = (square + norm[i] - apart**2) / 2
                    bound += 0.5 + 1e-6 * (square + norm[i])
                    scores, names = best[i]
                    if len(scores) >= k:
                        order = np.flatnonzero(bound >= scores[k - 1])
                        order = order[np.argsort(-bound[order], kind="stable")]
                    else:
                        order = np.argsort(-bound, kind="stable")
                    for low in range(0, len(order), STEP):
                        take = order[low:low + STEP]
                        if len(scores) >= k and bound[take[0]] < scores[k - 1]:
                            break
                        take = take[own[take] != ids[i]]
                        scores, names = np.concatenate((scores, _dots(x[take], q))), np.concatenate((names, own[take]))
                        first = np.lexsort((names, -scores))[:k]
                        scores, names = scores[first], names[first]
                    best[i] = scores, names
        count = [len(s) for s, _ in best]
        yield pa.record_batch({"query_id": np.repeat(ids, count), "vec_id": np.concatenate([n for _, n in best]),
                               "score": np.concatenate([s for s, _ in best])})
    return run


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Ties go to the smaller id.  Vectors without an id, or that are null or hold
    a null or non-finite component, take no part.  Shorter vectors count as
    filled with zeros.  A repeated id is a candidate for each of its rows, and
    one query (its largest row).
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec"), scaled(F.col(vector_col)).cast("array<double>").alias("x"),
                          is_query.alias("asks")).where("vec is not null and x is not null")
    table = settled(rows)
    queries = settled(table.where("asks").groupBy("vec").agg(F.max("x").alias("x")))
    width = table.agg(F.max(F.size("x"))).first()[0] or 1
    sample = table.orderBy(F.xxhash64("vec"), "x").limit(PIVOT_SAMPLE).select("x").collect()
    blocks = -(-queries.count() // QUERY_BLOCK)
    schema = "query_id bigint, vec_id bigint, score bigint"
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pivots = far_apart(_matrix(pa.array([r["x"] for r in sample], pa.list_(pa.float64())), width), PIVOTS)

    def found(block: int) -> DataFrame:
        own = queries.where(F.pmod(F.xxhash64("vec"), F.lit(blocks)) == block).orderBy("vec").collect()
        asked = _matrix(pa.array([r["x"] for r in own], pa.list_(pa.float64())), width)
        return table.select("vec", "x").mapInArrow(_search(k, np.array([r["vec"] for r in own], np.int64), asked, pivots), schema)

    # One block after the other, so that the driver holds one block of queries however many there are.
    folder = scratch_folder(vectors.sparkSession, "top-vectors")
    for block in range(blocks):
        found(block).write.mode("append").parquet(folder)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    merged = vectors.sparkSession.read.schema(schema).parquet(folder)
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
