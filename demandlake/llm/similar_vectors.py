"""Group embeddings that point in nearly the same direction.

1. Random hyperplanes give every vector one sign code per table. Two vectors that share a code in some table are
   compared, and only in the first table where they do, so every link counts once.
2. The signs of all tables together estimate an angle. Only vectors with a partner that may be close enough travel
   on with their components, and their cosines are computed exactly.
3. The links tie vectors into connected components. Links are counted where they are found, never listed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.components import components, tied
from demandlake.llm.tables import in_block_pairs, settled, sized

COSINE = 0.9
MISS = 1e-4
"""The greatest chance that a pair right at the threshold shares a code in no table; closer pairs are missed more rarely."""

BUCKET = 256
"""Vectors that share a code of a table, on average; more vectors get longer codes and more tables."""

BLOCK = 1024
"""Vectors of a bucket that are compared at a time, with as many others."""

SKETCH = 256
"""Signs from which an angle is estimated before a vector travels."""

RARE = 1e-6
"""The chance that such an estimate hides a pair at the threshold."""

_SEED = 11


def code_plan(vectors: int, cosine: float = COSINE) -> tuple[int, int]:
    """How many bits a code needs for that many vectors, and how many tables then miss a link with chance ``MISS``."""
    bits = min(max(math.ceil(math.log2(max(vectors, 1) / BUCKET)), 1), 31)
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISS) / math.log1p(-together)))


def most_differences(signs: int, cosine: float = COSINE) -> int:
    """The most signs of ``signs`` in which a pair at the threshold differs, but for a chance of ``RARE``."""
    p, left, n = math.acos(cosine) / math.pi, 1.0, -1
    while left > RARE and n < signs:
        n += 1
        left -= math.comb(signs, n) * p**n * (1 - p) ** (signs - n)
    return n


def _units(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of length one in double precision, filled with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    length = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    x = np.zeros((len(column), width))
    x[np.arange(width) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of very large and very small components finite
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _coded(width: int, bits: int, tables: int):
    """A task's function: the code of every vector in every table."""
    def run(batches):
        planes = np.random.default_rng(_SEED).standard_normal((width, tables * bits))
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            signs = (_units(batch.column("x"), width) @ planes > 0).reshape(len(batch), tables, bits)
            codes = (signs @ weights).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])
    return run


def _first_meetings(group: pa.Table, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a bucket's vectors, and which pairs of them meet here for the first time."""
    codes = group.column("codes").combine_chunks().flatten().to_numpy().reshape(len(group), tables)
    part, here = group.column("part").to_numpy(), group.column("table")[0].as_py()
    first = np.triu(np.ones((len(group),) * 2, bool), 1)
    if group.column("i")[0] != group.column("j")[0]:
        first &= part[:, None] != part[None, :]
    for t in range(here):
        first &= codes[:, t, None] != codes[None, :, t]
    return codes, first


def _with_partner(bits: int, tables: int, cosine: float):
    """A group's function: the vectors of a bucket that may have a link found here."""
    signs = min(bits * tables, SKETCH)
    most = most_differences(signs, cosine)

    def run(group: pa.Table) -> pa.Table:
        codes, first = _first_meetings(group, tables)
        sign = ((codes[:, :, None] >> np.arange(bits)) & 1).reshape(len(codes), -1)[:, :signs].astype(np.float32) * 2 - 1
        close = first & (sign @ sign.T >= signs - 2 * most)
        return group.select(["node", "table", "bucket"]).filter(pa.array(close.any(axis=0) | close.any(axis=1)))
    return run


def _linked(width: int, tables: int, cosine: float):
    """A group's function: each vector's number of links found in this bucket, and the vector it is tied to."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        x, node, copies = _units(group.column("x"), width), group.column("node").to_numpy(), group.column("copies").to_numpy()
        links = _first_meetings(group, tables)[1] & (x @ x.T >= cosine)
        root = tied(np.arange(len(node)), *np.nonzero(links))
        found = pa.table({"node": node, "links": links @ copies + links.T @ copies, "root": node[root]})
        return found.filter(pa.compute.greater(found.column("links"), 0))
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``, ``component_id`` is the smallest id that
    a chain of links reaches, and ``kept`` marks the row with that id.  Vectors that are null, empty or zero or hold a
    null or non-finite component link with nothing; so do rows without an id, whose component is null and which are
    not kept.  Shorter vectors count as filled with zeros.  Repeated rows are vectors of their own and link with each
    other.  An empty table gives no rows.
    """
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    source = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast(kind).alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("x", lambda v: v != 0), F.lit(False))
    # Two independent hashes stand for a vector's components.
    rows = source.select("id", "x", usable.alias("usable"), F.when(usable, F.xxhash64("x")).alias("h"),
                         F.when(usable, F.xxhash64(F.lit(_SEED), "x")).alias("g"))
    count, width = rows.where("usable").agg(F.count("*"), F.max(F.size("x"))).first()
    bits, tables = code_plan(count, cosine)

    distinct = rows.where("usable").groupBy("h", "g").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("x").alias("x"))
    numbered = distinct.withColumn("node", F.monotonically_increasing_id())
    coded = settled(numbered.mapInArrow(
        _coded(width or 1, bits, tables), f"h bigint, g bigint, id bigint, copies bigint, x {kind}, node bigint, codes array<int>"))

    bucket = ["table", "bucket"]
    entries = coded.select("node", "codes", F.posexplode("codes").alias(*bucket))
    partnered = settled(in_block_pairs(entries, bucket, BLOCK).groupBy(*bucket, "i", "j").applyInArrow(
        _with_partner(bits, tables, cosine), "node bigint, table int, bucket int").distinct())
    travelling = partnered.join(coded.select("node", "codes", "copies", "x"), "node")
    linked = settled(in_block_pairs(travelling, bucket, BLOCK).groupBy(*bucket, "i", "j").applyInArrow(
        _linked(width or 1, tables, cosine), "node bigint, links bigint, root bigint"))

    tied_to = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    alone = coded.where("copies > 1").join(links, "node", "left_anti").select("node", F.lit(0).cast("bigint").alias("links"))
    known = coded.select("h", "g", "id", "copies", "node").join(links.union(alone), "node").join(tied_to, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    known = settled(known)
    # Settled, so that a large component's side of the join can be split.
    least = settled(known.groupBy("component").agg(F.min("id").alias("least")))
    results = settled(known.join(sized(least), "component").select("h", "g", "least", (F.col("links") + F.col("copies") - 1).alias("n")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return rows.select("id", "h", "g").join(sized(results), ["h", "g"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
