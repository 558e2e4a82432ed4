"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, a source's repetition rate is its target divided
by its words, and each document is taken ``floor(rate)`` times plus one more
time by a draw seeded from its own values.  The draw's threshold is the point
below which the remaining fraction of the source's words lies, so that a few
long documents do not carry the source away from its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.tables import settled, sized
from demandlake.operators.ranking import global_positions

WEIGHTS = (3, 1, 2)
"""Weights of the sources in code-point order, repeating; a null source comes last."""

SHARE = 1.5
"""Words of the mix per word of the input."""

MOST = 2
"""No document is taken more often than this."""

STEPS = 1024
"""Resolution of the draws' threshold."""

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"


def size_in_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    closed = F.ltrim(F.concat(F.coalesce(text, F.lit("")), F.lit(" .")), F.lit(_SPACES))
    return (F.size(F.split(closed, _SPACE)) - 1).cast("bigint")


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    """A step from 0 to ``STEPS - 1`` that depends on the document's own values only."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(STEPS)).cast("int")


def _reshared(sources: DataFrame) -> DataFrame:
    """``target`` per source: shares by weight, capped at ``MOST`` times the source's words, the excess shared anew.

    Each turn sums a table of one row per source; only the sums reach Spark's driver.
    """
    cap = F.col("source_size") * MOST
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, cap).otherwise(0)).alias("held"),
                          F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open")).first()
        raised = (SHARE * row["all"] - row["held"]) / row["open"] if row["all"] and row["open"] else level
        if raised <= level:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))
        level = raised


def source_rates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 seed: int = 0) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``repeats`` and the ``threshold`` of one more copy."""
    return _rates(documents.select(F.col(source_col).alias("source"), size_in_words(F.col(text_col)).alias("size"),
                                   _draw(id_col, text_col, seed).alias("step")))


def _rates(measured: DataFrame) -> DataFrame:
    steps = settled(measured.groupBy("source", "step").agg(F.sum("size").alias("words")))
    ranked = global_positions(steps.groupBy("source").agg(F.sum("words").alias("source_size")),
                              [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("position") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    targets = _reshared(settled(ranked.select("source", "source_size", weight.alias("weight"))))
    # A source without words is taken once, as it is.
    rate = F.when(F.col("source_size") == 0, 1.0).otherwise(F.col("target") / F.col("source_size"))
    rated = targets.select("source", "source_size", "target", F.floor(rate).cast("int").alias("repeats")).withColumn(
        "rest", F.col("target") - F.col("repeats") * F.col("source_size"))
    # At most STEPS rows a source: a step belongs to the extra copy if that brings the sum nearer to the rest.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("step")) - F.col("words") / 2
    reached = steps.withColumn("middle", before).alias("s").join(rated.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")))
    return reached.groupBy("r.source", "source_size", "target", "repeats").agg(
        F.coalesce(F.max(F.when((F.col("middle") <= F.col("rest")) & (F.col("rest") > 0), F.col("step") + 1)), F.lit(0)).alias("threshold"))


def _copies(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """``documents`` (with ``source`` and ``step``) joined to their source's rate, and the ``copies`` to take."""
    joined = documents.alias("d").join(sized(settled(rates)).alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    return joined.select("d.*", "source_size", "target",
                         (F.col("repeats") + F.when(F.col("step") < F.col("threshold"), 1).otherwise(0)).alias("copies"))


def mix_plan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 0) -> DataFrame:
    """One row per document: ``size``, ``source_size``, ``target`` of its source, ``copies`` and ``taken`` words.

    Null texts have size 0. Repeated rows are drawn alike. The texts are read once.
    """
    measured = settled(documents.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"),
                                        size_in_words(F.col(text_col)).alias("size"), _draw(id_col, text_col, seed).alias("step")))
    return _copies(measured, _rates(measured)).select(
        F.col("doc").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          seed: int = 0) -> DataFrame:
    """The documents with all their columns, each as often as the mix takes it (0 to ``MOST`` times)."""
    rates = source_rates(documents, id_col, text_col, source_col, seed)
    rows = documents.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), _draw(id_col, text_col, seed).alias("step"))
    taken = _copies(rows, rates).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
