"""Score document quality by a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of the transformed statistics, its
covariance shrunk towards the pooled one.  The score is the posterior of the
good class, from Mahalanobis distances with cached Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.buffers import text_chunks, word_hashes
from demandlake.llm.tables import others

SHRINKAGE = 0.1
TRAIN_ROWS = 20_000
"""Labelled documents that are learned from, lowest hash of the id first."""

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,", "space": b" ", "line": b"\n",
          "symbol": b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~", "wide": bytes(range(0x80, 0x100))}


def statistics(text: pa.Array) -> np.ndarray:
    """Per text: log length, log shares of byte kinds, log word length, and the share of distinct words."""
    out = np.zeros((len(text), len(_KINDS) + 3))
    for start, data, offsets in text_chunks(text):
        rows, length = slice(start, start + len(offsets) - 1), np.diff(offsets)
        out[rows, 0] = np.log1p(length)
        for k, kind in enumerate(_KINDS.values(), 1):
            member = np.zeros(256, np.int32)
            member[list(kind)] = 1
            total = np.concatenate(([0], np.cumsum(member[data], dtype=np.int64)))
            out[rows, k] = np.log(np.diff(total[offsets]) / np.maximum(length, 1) + 0.003)
        row, words = word_hashes(data, offsets)
        count = np.bincount(row, minlength=len(length))
        order = np.lexsort((words, row))
        r, w = row[order], words[order]
        fresh = np.concatenate(([True], (r[1:] != r[:-1]) | (w[1:] != w[:-1]))) if len(r) else np.zeros(0, bool)
        out[rows, -2] = np.log((length + 1) / (count + 1))
        # Longer texts repeat more of their words in any case, hence the power.
        out[rows, -1] = np.log((np.bincount(r[fresh], minlength=len(length)) + 1) / (count + 1) ** 0.8)
    return out


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and the constant of the log-density."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(x: np.ndarray, y: np.ndarray) -> Discriminant:
    """Fit both classes; a class with fewer than two rows takes the pooled covariance."""
    pooled = (np.cov(x.T) if len(x) > 1 else 0) + 1e-4 * np.eye(x.shape[1])
    means, factors, constants = [], [], []
    for k in (0, 1):
        own = x[y == k]
        own_cov = np.cov(own.T) if len(own) > 1 else pooled
        lower = np.linalg.cholesky((1 - SHRINKAGE) * own_cov + SHRINKAGE * pooled)
        means.append(own.mean(axis=0) if len(own) else x.mean(axis=0))
        factors.append(np.linalg.inv(lower))
        constants.append(float(np.log((len(own) + 1) / (len(x) + 2)) - np.log(np.diag(lower)).sum()))
    return Discriminant(means, factors, constants)


def learn(documents: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Discriminant | None:
    """Fit on a bounded sample of the labels for which ``usable`` (of the id column) holds; None if no text has one."""
    sample = labels.where(usable & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("doc"), F.col(label_col).alias("label")).orderBy(F.xxhash64("doc"), "label").limit(TRAIN_ROWS)
    measure = F.arrow_udf(lambda text: pa.array(list(statistics(text)), pa.list_(pa.float64())), "array<double>")
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "doc").where("text is not null").select("label", measure("text").alias("x")).collect()
    return fit(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows])) if rows else None


def scored(documents: DataFrame, model: Discriminant | None, text_col: str = "text") -> DataFrame:
    """The documents with a quality ``score`` from 0 to 1; a null text scores as an empty one. Without a model it is 0.5.

    A column ``score`` is replaced.
    """
    if model is None:
        return documents.drop("score").select("*", F.lit(0.5).alias("score"))
    judge = F.arrow_udf(lambda text: pa.array(model.score(statistics(text))), "double")
    rows = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rows.select("row", judge("text").alias("score")).select(*others(documents, "score"), "score")
