"""Join documents whose sets of word runs have a Jaccard similarity of at least a threshold.

1. Each distinct set gets a MinHash signature; copies with equal sets share one.
2. Sets that agree on a band of hashes are candidates.  Their signatures are
   compared piece by piece, and a pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold is below a tolerance.
3. The remaining pairs tie sets into clusters.  Within a cluster every pair is
   verified exactly, in blocks of bounded size; pairs are counted, not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.buffers import mix64, shingle_hashes, text_chunks, word_hashes
from demandlake.llm.components import components, tied
from demandlake.llm.tables import in_block_pairs, settled, sized

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND = 32, 5
HASHES = BANDS * BAND
"""A pair at the threshold agrees on none of the bands with a probability below 1e-5."""

TOLERANCE = 1e-6
LOOKS = (32, 64, HASHES)
"""Numbers of hashes after which a pair may be dropped."""

BUCKET = 512
"""Sets of a bucket that are compared at a time, with as many others of the same bucket."""

BLOCK_SHINGLES = 1_000_000

_rng = np.random.default_rng(5)
_LOW, _HIGH, _PLACE = (_rng.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1) for _ in range(3))


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """The fewest equal hashes of ``n`` that keep a pair, under a uniform prior on the similarity.

    After m of n matches the similarity is Beta(m + 1, n - m + 1) distributed, and
    it reaches t with the probability that n + 1 throws of chance t give at most m hits.
    """
    def reaches(n: int, m: int) -> float:
        return sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
    return {n: next(m for m in range(n + 1) if reaches(n, m) >= tolerance) for n in LOOKS}


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set id, size, band keys and signature of each text; a text without words has no set.

    The signature keeps a byte of each hash. Chance agreements of bytes only spare pairs from being dropped.
    """
    for batch in batches:
        n = len(batch)
        node, size = np.zeros(n, np.int64), np.zeros(n, np.int32)
        signature = np.zeros((n, HASHES), np.uint32)
        for start, data, offsets in text_chunks(batch.column("text")):
            row, sets = shingle_hashes(*word_hashes(data, offsets), WORDS)
            if not len(row):
                continue
            first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            at = row[first] + start
            size[at] = np.diff(np.append(first, len(row)))
            node[at] = np.add.reduceat(sets * (sets | np.uint64(1)), first).view(np.int64)
            low, high = sets.astype(np.uint32), (sets >> np.uint64(32)).astype(np.uint32)
            for k in range(HASHES):
                signature[at, k] = np.minimum.reduceat(low * _LOW[k] + high * _HIGH[k], first)
        # Hashes of a band by their place in it, and the band by its number.
        keys = (signature.reshape(n, BANDS, BAND) * _PLACE.reshape(BANDS, BAND).astype(np.uint64) * _SPREAD).sum(axis=2, dtype=np.uint64)
        keys = mix64(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        bytes_ = ((signature * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
        yield pa.record_batch({
            "doc": batch.column("doc"), "digest": batch.column("digest"),
            "node": pa.array(node, mask=size == 0), "size": pa.array(size),
            "bands": pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.ravel()),
            "signature": pa.array([s.tobytes() for s in bytes_], pa.binary())})


_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURE_SCHEMA = "digest bigint, node bigint, size int, bands array<bigint>, signature binary"


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between sets of a bucket that survive the comparison of their signatures.

    Batches arrive sorted by bucket, or by pair of blocks of a large one. Pairs are tried at growing distance
    within it, and only if no tie joins them already. In a pair of blocks only sets of different blocks are tried.
    """
    needed, held = least_matches(), None
    def ties(table: pa.Table) -> pa.RecordBatch:
        bucket, node, size, part = (table.column(c).to_numpy() for c in ("bucket", "node", "size", "part"))
        one_block = table.column("one_block").to_numpy()
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(node), HASHES)
        parent = np.arange(len(node))
        for distance in range(1, len(node)):
            a = np.flatnonzero(bucket[distance:] == bucket[:-distance])
            if not len(a):
                break
            b = a + distance
            small, large = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
            keep = (parent[a] != parent[b]) & (small >= THRESHOLD * large - 1e-9) & (one_block[a] | (part[a] != part[b]))
            a, b = a[keep], b[keep]
            done, same = 0, np.zeros(len(a), np.int64)
            for n in LOOKS:
                same += (signature[a, done:n] == signature[b, done:n]).sum(axis=1)
                keep, done = same >= needed[n], n
                a, b, same = a[keep], b[keep], same[keep]
            parent = tied(parent, a, b)
        moved = np.flatnonzero(parent != np.arange(len(node)))
        return pa.record_batch({"a": pa.array(node[moved]), "b": pa.array(node[parent[moved]])})

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        bucket = table.column("bucket").to_numpy()
        whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if whole:
            yield ties(table.slice(0, whole))
        held = table.slice(whole)
    if held is not None and len(held):
        yield ties(held)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [b""] * len(batch)
        for start, data, offsets in text_chunks(batch.column("text")):
            row, found = shingle_hashes(*word_hashes(data, offsets), WORDS)
            cuts = np.searchsorted(row, np.arange(len(offsets)))
            for i in range(len(offsets) - 1):
                sets[start + i] = found[cuts[i]:cuts[i + 1]].tobytes()
        yield pa.record_batch({"node": batch.column("node"), "shingles": pa.array(sets, pa.binary())})


def _verified(group: pd.DataFrame) -> pd.DataFrame:
    """Exact links between the sets of one or two blocks: how many each has, and to which it is tied.

    In a pair of blocks only links across are counted.
    """
    group = group.sort_values("node", ignore_index=True)
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    size, copies, part = np.array([len(s) for s in sets]), group["copies"].to_numpy(), group["part"].to_numpy()
    n, owner = len(sets), np.repeat(np.arange(len(sets)), size)
    _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[code] > 1
    code, owner = np.unique(code[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    common, width = np.zeros((n, n), np.float32), 2048
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        i, j = np.searchsorted(code, (low, low + width))
        present = np.zeros((n, width), np.float32)
        present[owner[i:j], code[i:j] - low] = 1
        common += present @ present.T
    linked = common >= THRESHOLD * (size[:, None] + size[None, :] - common) - 1e-3
    linked &= (part[:, None] != part[None, :]) if group["i"][0] != group["j"][0] else ~np.eye(n, dtype=bool)
    parent = tied(np.arange(n), *np.nonzero(np.triu(linked)))
    return pd.DataFrame({"node": group["node"], "links": linked @ copies, "root": group["node"].to_numpy()[parent]})


def near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``class_id`` (smallest id of its class) and ``n_links`` (other documents at the threshold).

    Documents are in one class if a chain of links joins them.  A text of fewer
    than five words is one run.  Texts without words have no links and are a
    class each.  ``digest`` identifies the text and ``lead`` marks the class's
    representative (repeated rows of it are all marked).
    """
    rows = documents.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc"].dataType.simpleString()
    signed = settled(rows.mapInArrow(_signatures, f"doc {id_type}, {_SIGNATURE_SCHEMA}"))
    first = F.min(F.struct("doc", "digest"))
    sets = settled(signed.where("node is not null").groupBy("node").agg(
        first.alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("bands").alias("bands"), F.first("signature").alias("signature")))

    banded = sets.select("node", F.explode_outer("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = in_block_pairs(settled(banded.join(buckets, "bucket")), ["bucket"], BUCKET)
    compared = members.select(F.xxhash64("bucket", "i", "j").alias("bucket"), "part", F.expr("i = j").alias("one_block"), "node").join(
        sets.select("node", "size", "signature"), "node")
    likely = compared.repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(_likely, "a bigint, b bigint")
    clusters = settled(components(likely))

    clustered = settled(sets.select("node", "first", "copies", "size").join(clusters, "node"))
    blocks = clustered.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("sets"))
    blocks = blocks.select("component", F.greatest("blocks", F.ceil(F.col("sets") / 1024).cast("int")).alias("blocks"))
    leads = sized(clustered.select("node", F.col("first.doc").alias("doc"), F.col("first.digest").alias("digest")), 100_000).alias("l")
    texts = rows.alias("r").join(leads, F.col("r.digest").eqNullSafe(F.col("l.digest")) & F.col("r.doc").eqNullSafe(F.col("l.doc")))
    shingled = texts.select("node", "text").mapInArrow(_shingles, "node bigint, shingles binary").dropDuplicates(["node"])
    placed = shingled.join(clustered.select("node", "component", "copies"), "node").join(blocks, "component").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = placed.select("component", "node", "copies", "shingles", "part", other).withColumns(
        {"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    checked = settled(paired.groupBy("component", "i", "j").applyInPandas(_verified, "node bigint, links bigint, root bigint"))

    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = sets.select("node", "copies", "first").join(links, "node", "left").join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    head = named.groupBy("component").agg(F.min("first").alias("head"))
    results = settled(named.join(head, "component").select(
        "node", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = signed.select("doc", "digest", "node").join(results, "node", "left")
    own = F.struct("doc", "digest")
    return joined.select(F.col("doc").alias(id_col), F.coalesce("head.doc", "doc").alias("class_id"),
                         F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "digest",
                         (F.col("head").isNull() | F.col("head").eqNullSafe(own)).alias("lead"))


def one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, one of each class; texts without words all stay.

    Rows are matched with the copies to drop, which are far fewer than those to keep.
    """
    found = near_copies(documents, id_col, text_col)
    copies = found.groupBy(F.col(id_col).alias("doc"), "digest").agg(
        F.bool_or("lead").alias("lead"), F.count("*").alias("n"), F.max("n_links").alias("n_links"))
    copies = settled(copies.where("not lead or n > 1 and n_links > 0").select("doc", "digest", "lead"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("digest")).alias("d")
    same = F.col("d.digest").eqNullSafe(F.col("k.digest")) & F.col("d.doc").eqNullSafe(F.col("k.doc"))
    matched = rows.join(sized(copies).alias("k"), same, "left").select("row", "d.doc", "d.digest", "lead")
    # Only rows that repeat both id and text move, to leave one of them.
    once = matched.where("lead").dropDuplicates(["doc", "digest"])
    return matched.where("lead is null").union(once).select("row.*")
