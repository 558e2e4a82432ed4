"""Identify the language of texts with a small byte-level convolutional network trained in numpy.

Filters of several widths slide over the bytes of fixed-length windows; their
largest responses feed a softmax.  A text's score is the mean log-probability
over all its windows, so every byte counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.buffers import text_chunks
from demandlake.llm.tables import others

SPAN = 256
"""Bytes in a window."""

WIDTHS, FILTERS = (2, 3, 4), 16
TRAIN_PER_LANGUAGE = 1500
"""Most training texts per language: hashed into so many places, the lowest hash of each; one window of each is learned from."""

STEPS, BATCH, RATE = 400, 64, 0.01
UNKNOWN = "und"


@dataclass
class Network:
    """``tables[j]`` holds the weights of byte ``j`` of every filter; shorter filters are zero at the end."""

    languages: list[str]
    tables: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each window and its bytes, ASCII letters lower-cased; short ones are filled with spaces."""
    length = np.diff(offsets)
    count = -(-length // SPAN)
    row = np.repeat(np.arange(len(length)), count)
    index = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    # The last window of a long text ends with the text.
    start = offsets[row] + np.minimum(index * SPAN, np.maximum(length[row] - SPAN, 0))
    at = start[:, None] + np.arange(SPAN)
    inside = at < offsets[row + 1][:, None]
    found = np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else 32, 32).astype(np.uint8)
    return row, np.where((found >= 65) & (found <= 90), found + 32, found).astype(np.uint8)


def train(texts: list[str], languages: list[str], seed: int = 0) -> Network:
    """Fit the network by Adam on one window per text."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    encoded = [t.encode()[:SPAN] for t in texts]
    _, x = windows(np.frombuffer(b"".join(encoded), np.uint8), np.concatenate(([0], np.cumsum([len(e) for e in encoded]))))
    y = np.array([names.index(k) for k, e in zip(languages, encoded, strict=True) if e])
    total, reach = FILTERS * len(WIDTHS), max(WIDTHS)
    live = np.repeat(np.array([[j < w for w in WIDTHS] for j in range(reach)]), FILTERS, axis=1)[:, None, :]
    params = [rng.normal(0, 0.1, (reach, 256, total)) * live, np.zeros(total), rng.normal(0, 0.1, (total, len(names))), np.zeros(len(names))]
    moment, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    column = np.arange(total)
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(x), BATCH)
        b, (tables, bias, out, out_bias) = x[pick], params
        places = SPAN - reach + 1
        response = sum(tables[j][b[:, j:j + places]] for j in range(reach))
        best = response.argmax(axis=1)
        pooled = np.take_along_axis(response, best[:, None, :], 1)[:, 0] + bias
        hidden = np.maximum(pooled, 0)
        logits = hidden @ out + out_bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(BATCH), y[pick]] -= 1
        p /= BATCH
        back = (p @ out.T) * (pooled > 0)
        grad = np.zeros_like(tables)
        for j in range(reach):
            np.add.at(grad[j], (np.take_along_axis(b, best + j, 1), column), back)
        for k, g in enumerate((grad * live, back.sum(axis=0), hidden.T @ p, p.sum(axis=0))):
            moment[k] += 0.1 * (g - moment[k])
            square[k] += 0.001 * (g * g - square[k])
            params[k] = params[k] - RATE * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return Network(names, *(p.astype(np.float32) for p in params))


def log_probabilities(net: Network, x: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log-probabilities per window; ``pairs`` (see ``byte_pairs``) answer two bytes with one look-up."""
    codes = np.ascontiguousarray((x[:, :-1].astype(np.int32) * 256 + x[:, 1:]).T)
    best = np.full((len(x), net.bias.size), -np.inf, np.float32)
    for place in range(SPAN - max(WIDTHS) + 1):
        np.maximum(best, pairs[0][codes[place]] + pairs[1][codes[place + 2]], out=best)
    logits = np.maximum(best + net.bias, 0) @ net.out + net.out_bias
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def byte_pairs(net: Network) -> tuple[np.ndarray, np.ndarray]:
    first, second, third, fourth = net.tables
    return tuple((a[:, None, :] + b[None, :, :]).reshape(65536, -1) for a, b in ((first, second), (third, fourth)))


def predict(net: Network, text: pa.Array, pairs: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """``lang_pred`` and ``score`` of each text of an Arrow column."""
    total = np.zeros((len(text), len(net.languages)))
    for start, data, offsets in text_chunks(text):
        row, x = windows(data, offsets)
        if len(row):
            found = log_probabilities(net, x, pairs)
            first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            total[row[first] + start] = np.add.reduceat(found, first, axis=0) / np.diff(np.append(first, len(row)))[:, None]
    p = np.exp(total - total.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    names = np.array(net.languages, dtype=object)[p.argmax(axis=1)]
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(p.max(axis=1))], ["lang_pred", "score"])


def learn(documents: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """Train on a bounded sample of the labelled documents for which ``usable`` holds; None if there are none."""
    draw = F.xxhash64(id_col, text_col)
    start = F.pmod(draw, F.greatest(F.length(text_col) - SPAN, F.lit(1))).cast("int") + 1
    labelled = documents.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).substr(start, F.lit(SPAN)).alias("part"), draw.alias("draw"))
    # Every task keeps one text per place before the shuffle, however common a language is.
    place = F.pmod("draw", F.lit(TRAIN_PER_LANGUAGE)).alias("place")
    rows = labelled.groupBy("lang", place).agg(F.min(F.struct("draw", "part")).alias("least")).select(
        "lang", "place", "least.part").orderBy("lang", "place").collect()
    return rows and train([r["part"] for r in rows], [r["lang"] for r in rows]) or None


def identified(documents: DataFrame, net: Network | None, text_col: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` (0 to 1); a null text or one without a letter is ``und`` with score 0.

    So is every text if there is no network.  Columns of these names are replaced.
    """
    if net is None:
        return documents.drop("lang_pred", "score").select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    pairs: list = []

    @F.arrow_udf("lang_pred string, score double")
    def guess(text: pa.Array) -> pa.Array:
        if not pairs:
            pairs.append(byte_pairs(net))
        return predict(net, text, pairs[0])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rows.select("row", known.alias("known"), guess("text").alias("found")).select(
        *others(documents, "lang_pred", "score"), F.when(F.col("known"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.col("found.score")).otherwise(0.0).alias("score"))
