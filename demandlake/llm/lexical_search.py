"""Rank all documents for each of a set of short items, by weighted term matches.

The search runs the other way round: the items' terms form a small inverted index that every task holds, and the
documents stream past it.  A task keeps the best few documents of each item; the tasks' lists are merged at the end.

The score is an integer variant of BM25.  With N documents that have a term, L terms in all of them and n in this one,
a term in df documents weighs ``w = floor(1000 * ln((2N + 2) / (2 df + 1)))``, and tf occurrences add
``w * ((1000000000 * tf) div (1000 * tf + 8 * m))`` with ``m = 25 + (75 * n * N) div L``, once for each time that the item
holds the term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.buffers import text_chunks, word_hashes
from demandlake.llm.tables import settled
from demandlake.session import scratch_folder

TOP = 10
INDEX_TERMS = 500_000
"""Terms of items that one pass over the documents holds, about; more items take more passes."""

MATCHES = 1 << 20
"""Matches of documents with items that a task adds up at a time."""


@dataclass(frozen=True)
class Index:
    """Terms (sorted hashes) with the items that hold them: those of term t are ``item[start[t]:start[t + 1]]``."""

    items: np.ndarray
    terms: np.ndarray
    start: np.ndarray
    item: np.ndarray
    times: np.ndarray


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each item holds each of its terms."""
    for batch in batches:
        for start, data, offsets in text_chunks(batch.column("text")):
            row, term = word_hashes(data, offsets)
            pairs, times = np.unique(np.stack((row.astype(np.uint64), term)), axis=1, return_counts=True)
            at = pa.array(pairs[0].astype(np.int64) + start)
            yield pa.record_batch({"item": batch.column("item").take(at), "term": pairs[1].view(np.int64), "times": times})


def _index(rows: pa.Table) -> Index:
    """The inverted index of ``(item, term, times)`` rows."""
    items, item = np.unique(rows.column("item").to_numpy(), return_inverse=True)
    term, times = rows.column("term").to_numpy().view(np.uint64), rows.column("times").to_numpy()
    order = np.lexsort((item, term))
    terms, start = np.unique(term[order], return_index=True)
    return Index(items, terms, np.append(start, len(term)), item[order], times[order])


def _counts(terms: np.ndarray):
    """A task's function: each document's number of terms, and the places and counts of those in the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column("text")):
                row, term = word_hashes(data, offsets)
                rows = len(offsets) - 1
                place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                known = terms[place] == term
                cell, count = np.unique(row[known].astype(np.int64) * len(terms) + place[known], return_counts=True)
                cuts = np.searchsorted(cell, np.arange(rows + 1) * len(terms)).astype(np.int32)
                yield pa.record_batch({
                    "doc": batch.column("doc").slice(start, rows), "n": np.bincount(row, minlength=rows),
                    "term": pa.ListArray.from_arrays(cuts, (cell % len(terms)).astype(np.int32)),
                    "tf": pa.ListArray.from_arrays(cuts, count.astype(np.int32))})
    return run


def _frequencies(size: int):
    """A task's function: in how many of its documents each term of the index occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(batch.column("term").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(df)
        yield pa.record_batch({"term": held.astype(np.int32), "df": df[held]})
    return run


class Best:
    """The best ``k`` documents of each item so far: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.last = k, np.zeros(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        able = (score > 0) & (score >= self.last[item])
        if not able.any():
            return
        item, doc, score = (np.concatenate(x) for x in ((self.item, item[able]), (self.doc, doc[able]), (self.score, score[able])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.k
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        full = place[kept] == self.k - 1
        self.last[self.item[full]] = self.score[full]


def _search(index: Index, weight: np.ndarray, documents: int, terms: int, k: int):
    """A task's function: the best documents of each item among its own."""
    length = np.diff(index.start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(index.items), k)
        for batch in batches:
            batch = batch.filter(batch.column("doc").is_valid())
            doc, n = batch.column("doc").to_numpy(), batch.column("n").to_numpy()
            term, tf = batch.column("term").flatten().to_numpy(), batch.column("tf").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), batch.column("term").value_lengths().to_numpy())
            m = 25 + 75 * n * documents // max(terms, 1)
            worth = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
            matches = np.concatenate(([0], np.cumsum(length[term])))
            by_doc = matches[np.searchsorted(row, np.arange(len(batch) + 1))]
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(by_doc, by_doc[low] + MATCHES, side="right")) - 1)
                part = slice(*np.searchsorted(row, (low, high)))
                size = length[term[part]]
                # The places in the index of every match: a run for each term of each document.
                at = np.arange(size.sum()) + np.repeat(index.start[term[part]] - (matches[part] - matches[part.start]), size)
                cell = np.repeat((row[part] - low) * len(index.items), size) + index.item[at]
                found, cell = np.unique(cell, return_inverse=True)
                score = np.zeros(len(found), np.int64)
                np.add.at(score, cell, np.repeat(worth[part], size) * index.times[at])
                best.add(found % len(index.items), doc[low + found // len(index.items)], score)
                low = high
        yield pa.record_batch({"item": index.items[best.item], "doc": best.doc, "score": best.score})
    return run


def lexical_search(documents: DataFrame, items: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", index_terms: int = INDEX_TERMS) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Only scores above 0 count, and ties go to the smaller id.  Terms are runs of digits, letters and characters beyond
    ASCII, with A-Z lower-cased; a null or empty text has none.  Documents without an id count in the statistics but are
    never found, and items without an id are not asked.  A repeated document competes with each of its rows.  Repeated
    rows of an item are one item; an id with several texts is asked with the terms of all of them.  An item without a
    match, and an empty table of either kind, give no rows.
    """
    spark = documents.sparkSession
    asked = items.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).alias("text")).where("item is not null").distinct()
    held = settled(asked.mapInArrow(_item_terms, "item bigint, term bigint, times bigint").groupBy("item", "term").agg(
        F.sum("times").alias("times")))
    passes = -(-held.count() // index_terms)
    texts = documents.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    folder = scratch_folder(spark, "lexical-search")

    for number in range(passes):
        index = _index(held.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow())
        if not len(index.terms):
            continue
        counted = settled(texts.mapInArrow(_counts(index.terms), "doc bigint, n bigint, term array<int>, tf array<int>"))
        total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        frequency = counted.select("term").mapInArrow(_frequencies(len(index.terms)), "term int, df bigint").groupBy("term").agg(
            F.sum("df").alias("df")).collect()
        weight = np.zeros(len(index.terms), np.int64)
        for term, df in frequency:
            weight[term] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * df + 1)))
        counted.mapInArrow(_search(index, weight, total["documents"], total["terms"], k), "item bigint, doc bigint, score bigint").write.mode(
            "append").parquet(folder)

    schema = "item bigint, doc bigint, score bigint"
    found = spark.read.schema(schema).parquet(folder) if passes else spark.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
