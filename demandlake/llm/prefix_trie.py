"""The trie of shared beginnings of conversations.

Every beginning of a conversation has a digest that its turns add up to.  A count-min sketch over all digests proves
most beginnings to be the only one of their kind: their estimate, which is never too low, is one.  Those are finished
where they are.  Only beginnings that may be shared are shuffled and grouped exactly.

Conversations are range-partitioned by id and turn, so a very long one is spread over several tasks; what its earlier
parts add up to is handed on to the later ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.buffers import mix64
from demandlake.llm.tables import settled, sized

SKETCH_ROWS = 2
CELLS_PER_TURN = 8
MOST_CELLS = 1 << 27
"""Cells of a sketch row at most: the sketch takes 32 MB then.  With many more turns than that fewer beginnings are
proven to be single, and more of them are grouped exactly."""

SEGMENT = 1 << 18

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
NODE = ["depth", "h", "g"]
"""Identifies a node: its depth and the digest of its turns in two halves."""


@dataclass(frozen=True)
class Trie:
    """``nodes``, and ``ends``: each conversation (``conv_id``) with the node at which it ends.

    A node has its ``conv_id`` (smallest member; its last turn is that conversation's turn number ``depth``),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the words that need not be
    processed again when each node of its subtree is processed once.
    """

    nodes: DataFrame
    ends: DataFrame


def _power(base: int, exponent: np.ndarray) -> np.ndarray:
    out, square, left = np.ones(len(exponent), np.uint64), base, exponent.astype(np.int64)
    while left.any():
        out[left & 1 == 1] *= np.uint64(square)
        square, left = square * square % (1 << 64), left >> 1
    return out


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all beginnings, counted from the first turn that this task has of a conversation."""
    task, before = TaskContext.get().partitionId(), None
    for batch in batches:
        if not len(batch):
            continue
        conv = batch.column("conv").to_numpy()
        roles, texts = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("role", "text"))
        turns = b"".join(hashlib.blake2b(len(r).to_bytes(8) + r + t, digest_size=16).digest() for r, t in zip(roles, texts))
        halves = np.frombuffer(turns, np.uint64).reshape(-1, 2)
        n = np.arange(len(conv))
        first = np.maximum.accumulate(np.where(np.concatenate(([True], conv[1:] != conv[:-1])), n, 0))
        goes_on = (first == 0) & (before is not None and before[0] == conv[0])
        place = n - first + (before[1] * goes_on if before else 0)
        columns = {"task": np.full(len(conv), task, np.int32), "conv": conv, "depth": place + 1}
        for k, (half, base) in enumerate(zip("hg", _BASES)):
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(halves[:, k] * _power(base, place))))
            start = np.uint64(before[2 + k]) * goes_on if before else np.zeros(len(conv), np.uint64)
            columns[half] = total[1:] - total[first] + start
            columns["up_" + half] = total[:-1] - total[first] + start
        before = (conv[-1], int(place[-1]) + 1, int(columns["h"][-1]), int(columns["g"][-1]))
        columns["words"] = np.array([len(t.split()) for t in texts], np.int64)
        yield pa.record_batch({c: v.view(np.int64) if v.dtype == np.uint64 else v for c, v in columns.items()})


def _handed_on(parts: list) -> tuple[dict, set]:
    """What each task's first conversation already had, and the tasks whose last conversation goes on.

    ``parts`` has a row per task, in order: its first conversation, and the last beginning that it added up.
    """
    carry, goes_on, before = {}, set(), None
    for part in parts:
        last = part["last"]
        conv, depth, halves = last["conv"], last["depth"], [last["h"], last["g"]]
        if before and before[0] == part["first"]:
            carry[part["task"]] = before[:3]
            goes_on.add(before[3])
            if conv == before[0]:
                halves = [(a + pow(base, before[1], 1 << 64) * b) % (1 << 64) for a, b, base in zip(before[2], halves, _BASES)]
                depth += before[1]
        before = (conv, depth, halves, part["task"])
    return carry, goes_on


def _whole(carry: dict, goes_on: set):
    """A task's function: beginnings counted from each conversation's first turn, and whether it ends there."""
    def counted(batch: pa.RecordBatch, next_conv: int | None) -> pa.RecordBatch:
        columns = {c: batch.column(c).to_numpy().copy() for c in batch.schema.names}
        task, conv = columns.pop("task")[0], columns["conv"]
        columns["last"] = np.append(conv[1:] != conv[:-1], conv[-1] != next_conv)
        if task in carry:
            first, depth, halves = carry[task]
            own = conv == first
            columns["depth"][own] += depth
            for half, start, base in zip("hg", halves, _BASES):
                for c in (half, "up_" + half):
                    value = columns[c].view(np.uint64)
                    value[own] = np.uint64(start % (1 << 64)) + value[own] * np.uint64(pow(base, depth, 1 << 64))
        return pa.record_batch(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if len(batch):
                if held is not None:
                    yield counted(held, batch.column("conv")[0].as_py())
                held = batch
        if held is not None:
            yield counted(held, held.column("conv")[-1].as_py() if held.column("task")[0].as_py() in goes_on else None)
    return run


def _cells(h: np.ndarray, g: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each digest in each row of the sketch, numbered through all rows."""
    a, b = mix64(h.view(np.uint64)), g.view(np.uint64) | np.uint64(1)
    return [(mix64(a + np.uint64(r) * b) % np.uint64(cells)).astype(np.int64) + r * cells for r in range(SKETCH_ROWS)]


def _touched(cells: int):
    """A task's function: the cells that digests fall into, by segment; a cell counts twice at most in each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, count = np.unique(np.concatenate(_cells(batch.column("h").to_numpy(), batch.column("g").to_numpy(), cells)), return_counts=True)
            cell = np.repeat(cell, np.minimum(count, 2))
            segment, start = np.unique(cell // SEGMENT, return_index=True)
            lists = pa.ListArray.from_arrays(np.append(start, len(cell)).astype(np.int32), (cell % SEGMENT).astype(np.int32))
            yield pa.record_batch({"segment": segment.astype(np.int32), "cells": lists})
    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit per cell of each segment: whether it counts two or more. Rows come sorted by segment."""
    now, count = None, np.zeros(SEGMENT, np.int64)

    def bits() -> pa.RecordBatch:
        return pa.record_batch({"segment": np.array([now], np.int32), "bits": pa.array([np.packbits(count > 1).tobytes()], pa.binary())})

    for batch in batches:
        for segment, cells in zip(batch.column("segment").to_pylist(), batch.column("cells")):
            if segment != now:
                if now is not None:
                    yield bits()
                now, count = segment, np.zeros(SEGMENT, np.int64)
            count += np.bincount(cells.values.to_numpy(), minlength=SEGMENT)
    if now is not None:
        yield bits()


def _screened(sketch: np.ndarray, cells: int):
    """A task's function: marks the beginnings, and their parents, that more than one conversation may have."""
    def shared(h: np.ndarray, g: np.ndarray) -> np.ndarray:
        hit = [sketch[c >> 3] >> (7 - (c & 7)).astype(np.uint8) & 1 for c in _cells(h, g, cells)]
        return np.logical_and.reduce(hit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h, g, up_h, up_g = (batch.column(c).to_numpy() for c in ("h", "g", "up_h", "up_g"))
            marks = [pa.array(shared(h, g)), pa.array(shared(up_h, up_g) | (batch.column("depth").to_numpy() == 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "shared", "up_shared"])
    return run


def beginnings(turns: DataFrame) -> DataFrame:
    """All beginnings of all conversations, marked ``shared`` unless the sketch proves them to be single."""
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv", "turn", F.xxhash64("role", "text")]
    fields = "conv bigint, depth bigint, h bigint, up_h bigint, g bigint, up_g bigint, words bigint"
    parts = settled(turns.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(_added_up, "task int, " + fields))
    # One row per task.
    seams = parts.groupBy("task").agg(F.min("conv").alias("first"), F.max(F.struct("conv", "depth", "h", "g")).alias("last"), F.count("*").alias("n")).orderBy("task").collect()
    carry, goes_on = _handed_on(seams)
    whole = parts.mapInArrow(_whole(carry, goes_on), fields + ", last boolean")

    cells = min(MOST_CELLS, max(SEGMENT, 1 << (CELLS_PER_TURN * sum(s["n"] for s in seams)).bit_length()))
    touched = whole.mapInArrow(_touched(cells), "segment int, cells array<int>").repartition("segment").sortWithinPartitions("segment")
    sketch = np.zeros(SKETCH_ROWS * cells // 8, np.uint8)
    for segment, bits in touched.mapInArrow(_counted, "segment int, bits binary").collect():
        sketch[segment * SEGMENT // 8:(segment + 1) * SEGMENT // 8] = np.frombuffer(bits, np.uint8)
    return settled(whole.mapInArrow(_screened(sketch, cells), fields + ", last boolean, shared boolean, up_shared boolean"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); its root is the empty beginning.

    Turns are ordered by number, null first, and turns of one number in an order that their contents fix.  A null role
    or text is an empty one.  Repeated rows are turns of their own, and turns without a ``conv_id`` belong to no
    conversation.  ``conversations`` may list more ids (``conv_id``), of conversations without a turn.  Without any
    conversation there are no nodes.
    """
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = beginnings(turns.select(F.col("conv_id").cast("bigint").alias("conv"), "turn", *blank).where("conv is not null"))
    up = [F.col("depth") - 1, F.col("up_h"), F.col("up_g")]
    parent = [c.alias(n) for c, n in zip(up, NODE)]

    grouped = settled(rows.where("shared").groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.first("words").alias("words"), F.first("up_h").alias("up_h"), F.first("up_g").alias("up_g")))
    single = rows.where("not shared")
    children = settled(grouped.select(*parent).union(single.where("up_shared").select(*parent)).groupBy(*NODE).agg(F.count("*").alias("n_children")))
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    shared = settled(grouped.join(children, NODE, "left").select(
        *NODE, "conv", "n_convs", "up_h", "up_g", F.coalesce("n_children", F.lit(0)).alias("n_children"), saved))

    # A node counts for the beginnings of its smallest member only, so each of its ancestors counts it once.
    known = sized(shared.select(*NODE, F.col("conv").alias("least"), "n_children", "saved"))
    own = F.col("conv") == F.col("least")
    counted = rows.where("shared").select(*NODE, "conv").join(known, NODE).select(
        *NODE, "conv", F.lit(True).alias("shared"), (own & (F.col("n_children") == 0)).cast("bigint").alias("leaf"), F.when(own, F.col("saved")).otherwise(0).alias("saved"))
    tails = single.where("last").select(*NODE, "conv", F.lit(False).alias("shared"), F.lit(1).cast("bigint").alias("leaf"), F.lit(0).cast("bigint").alias("saved"))
    below = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = counted.union(tails).select(*NODE, "shared", F.sum("leaf").over(below).alias("leaf"), F.sum("saved").over(below).alias("saved")).where("shared").groupBy(*NODE).agg(
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ids = rows.where("last").select("conv", *NODE)
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("bigint").alias("conv")).where("conv is not null").distinct()
        empty = listed.join(ids.select("conv"), "conv", "left_anti")
        ids = ids.union(empty.select("conv", *[F.lit(0).cast("bigint")] * 3))
    ends = settled(ids)
    top = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.count_if(F.col("depth") == 0).alias("without")).first()
    leaves = shared.where("n_children = 0").count() + single.where("last").count()
    at_top = children.where("depth = 0").first()
    root = turns.sparkSession.createDataFrame(
        [(0, 0, 0, top["conv"], None, top["n_convs"], at_top["n_children"] if at_top else 0, leaves or 1, shared.agg(F.sum("saved")).first()[0] or 0)] if top["n_convs"] else [],
        "depth bigint, h bigint, g bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")

    above = sized(shared.select(*[F.col(c).alias("up_" + c) for c in NODE], F.col("conv").alias("up_conv")))
    all_but_root = shared.join(sums, NODE).select(*NODE, "conv", "up_h", "up_g", "n_convs", "n_children", "n_leaves", "saved_tokens").union(
        single.where("up_shared").select(*NODE, "conv", "up_h", "up_g", *_alone()))
    placed = all_but_root.withColumn("up_depth", F.col("depth") - 1).join(above, ["up_depth", "up_h", "up_g"], "left")
    up_conv = F.when(F.col("depth") == 1, F.lit(top["conv"])).otherwise(F.coalesce("up_conv", "conv"))
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = placed.select(*NODE, F.col("conv").alias("conv_id"), up_conv.alias("parent_conv_id"), *counts).union(
        single.where("not up_shared").select(*NODE, "conv", "conv", *_alone())).union(root)
    return Trie(nodes, ends.select(F.col("conv").alias("conv_id"), *NODE))


def _alone() -> list:
    """The counts of a node with one conversation: it has one leaf and saves nothing."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    return [one.alias("n_convs"), F.when(F.col("last"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens")]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids joined by commas, a few rows for each node; rows come sorted by node and id."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in NODE])
        conv = batch.column("conv_id").to_numpy()
        if not len(conv):
            continue
        cuts = np.append(np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))), len(conv))
        texts = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.record_batch({**{c: keys[i, cuts[:-1]] for i, c in enumerate(NODE)}, "first": conv[cuts[:-1]], "piece": texts})


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.record_batch({**{c: pa.array([v], pa.int64()) for c, v in zip(NODE, now)}, "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for *node, piece in zip(*(batch.column(c).to_pylist() for c in (*NODE, "piece"))):
            if node == now:
                digest.update(b",")
            else:
                if now:
                    yield row()
                now, digest = node, hashlib.sha256()
            digest.update(piece.encode())
    if now:
        yield row()


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node at which conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Ids are sorted in ranges, so the last step reads a few long pieces even of a node with very many of them.
    """
    partitions = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = "depth bigint, h bigint, g bigint"
    pieces = ends.repartitionByRange(partitions, *NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(_pieces, key + ", first bigint, piece string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digested, key + ", ends_sha256 string")
