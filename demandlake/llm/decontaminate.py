"""Find benchmark passages in documents by a prefix-filtered set join.

A passage is a window of consecutive item words.  For a window to be contained
in a document, every one of its words has to be, so its rarest word is a
sufficient prefix: only documents with that word are candidates.  Rarity is
counted over all documents.  A candidate has a fixed start relative to the
rare word, which must leave room for the window, and is verified word by word.

The documents are never shuffled: their words meet a broadcast table of
windows, in blocks of bounded size, and only hits move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.tables import settled, sized
from demandlake.llm.words import END, placed_words, stands_at, words, words_and_end

WINDOW = 10
BLOCK_WINDOWS = 200_000


def _windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Each distinct window (``phrase``) and the sorted ids of the items that hold it."""
    listed = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"),
                          words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (listed.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start") + 1, window).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item").alias("items")))


def _anchored(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Windows whose words all occur in the documents, with their rarest word and its offset."""
    vocabulary = settled(windows.select(F.explode("phrase").alias("word")).distinct())
    counts = placed_words(documents).join(sized(vocabulary), "word").groupBy("word").agg(F.count("*").alias("uses"))
    rated = windows.select("phrase", "items", F.posexplode("phrase").alias("offset", "word")).join(counts, "word")
    return (rated.groupBy("phrase").agg(
        F.min(F.struct("uses", "offset", "word")).alias("rarest"), F.first("items").alias("items"), F.count("*").alias("found"))
        .where(F.col("found") == F.size("phrase"))
        .select("phrase", "items", F.col("rarest.offset").alias("offset"), F.col("rarest.word").alias("word")))


def contamination(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: its words, how many lie in a benchmark window, and the items found.

    Returns ``id_col``, ``digest`` (hash of the text), ``n_words``, ``n_hit``,
    ``items`` (sorted item ids) and ``contaminated``.  An item of fewer words
    than ``window`` is one window; null or wordless texts have no words and no
    hits; a null item id is named ``null``.  Repeated rows keep a row each.
    """
    rows = documents.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("digest"),
                            words_and_end(F.col(text_col)).alias("words"))
    anchored = settled(_anchored(settled(_windows(items, item_id, item_text, window)), rows))
    blocks = max(1, -(-anchored.count() // block_windows))
    # Every document has one END, so it stays in the result without a hit.
    end = documents.sparkSession.range(1).select(F.lit(END).alias("word"))

    def hits(block: int) -> DataFrame:
        table = anchored.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block)
        if block == 0:
            table = table.unionByName(end, allowMissingColumns=True)
        start = F.col("at") - F.col("offset")
        found = placed_words(rows, "doc", "digest", "words").join(F.broadcast(table), "word").where(
            F.col("phrase").isNull() | stands_at(F.col("words"), start, F.col("phrase")))
        return found.select("doc", "digest", F.when(F.col("phrase").isNull(), F.col("at")).alias("n_words"),
                            F.when(F.col("phrase").isNotNull(), F.struct(start.alias("start"), (start + F.size("phrase")).alias("end")))
                            .alias("span"), "items")

    grouped = reduce(DataFrame.unionByName, [hits(b) for b in range(blocks)]).groupBy("doc", "digest").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.count("n_words").cast("int").alias("copies"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct((done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
                                 F.greatest(done["end"], s["end"]).alias("end")),
        lambda done: done["n"].cast("bigint"))
    return grouped.select(F.col("doc").alias(id_col), "digest", "n_words", covered.alias("n_hit"), "items",
                          (F.size("spans") > 0).alias("contaminated"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def without_contaminated(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    flagged = settled(contamination(documents, items, id_col, text_col, **options).where("contaminated")
                      .select(F.col(id_col).alias("doc"), "digest").distinct())
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("digest"))
    found, flagged = rows.alias("d"), sized(flagged).alias("f")
    same = F.col("d.digest").eqNullSafe(F.col("f.digest")) & F.col("d.doc").eqNullSafe(F.col("f.doc"))
    return found.join(flagged, same, "left_anti").select("row.*")
