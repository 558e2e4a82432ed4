"""Write pages to WARC archives and read archives back in parallel.

Archives are plain text to Spark: a row is a record, and the blank lines that
end a record are the line separator.  For reading, the version line that opens
a record is the separator, so large archives are split over tasks.  That line
may also stand inside a payload.  Each candidate therefore points to where its
successor starts, and only what is reachable from the start of the file by
these pointers is a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.llm.tables import settled, sized

OPENING = "WARC/1.0\r\n"
CLOSING = "\r\n\r\n"
REVISIT_FROM = 0
"""Equal payloads of at least so many bytes are stored once."""

_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes: five hex digits make four characters."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), *_BASE32)


def _records(pages: DataFrame, id_col: str, url_col: str, html_col: str, revisit_from: int) -> DataFrame:
    """One column ``value``: header and block of a record for each page."""
    page = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html")).withColumns(
        {"digest": sha1_base32(F.col("html")), "length": F.octet_length("html")})
    # Digests are counted per task before they move, so a payload on a third of all pages is no hot key.
    first = page.where(F.col("length") >= revisit_from).groupBy("digest").agg(F.max("page").alias("original"), F.count("*").alias("n"))
    repeated = settled(first.where("n > 1").select("digest", "original"))
    rows = page.join(sized(repeated), "digest", "left")
    revisit = (F.col("length") >= revisit_from) & F.col("original").isNotNull() & ~F.col("page").eqNullSafe(F.col("original"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit(OPENING), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", name("page")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.col("length").cast("string")), F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
            line("WARC-Refers-To", name("original")))).otherwise(""),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("length")).cast("string")), F.lit("\r\n"))
    return rows.select(F.concat(header, F.when(revisit, "").otherwise(F.col("html"))).alias("value"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_from: int = REVISIT_FROM) -> None:
    """Write a record per page to new archives in ``folder``.

    Of pages with equal payloads that with the largest id is stored (each row
    of it, if the id repeats); the others become revisits of it.  A null page
    is empty; a null id is an empty name.
    """
    _records(pages, id_col, url_col, html_col, revisit_from).write.option("lineSep", CLOSING).text(folder)


def _pieces(spark: SparkSession, paths: list[str]) -> DataFrame:
    """What stands between two version lines, with its header and the length its header asks for."""
    text = spark.read.option("lineSep", OPENING).text(paths)
    head = F.substring_index("value", CLOSING, 1)
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value", F.octet_length("value").alias("length"), head.alias("head")).withColumn(
        "wanted", F.octet_length("head") + 2 * len(CLOSING) + F.regexp_extract("head", r"(?m)^Content-Length: (\d{1,18})\r?$", 1).try_cast("bigint"))


def _reachable(candidates: DataFrame) -> DataFrame:
    """Candidates (``file``, ``at``, ``next``) on the chain from the first one of each file, by pointer jumping."""
    reached = settled(candidates.where(F.col("at") == len(OPENING)).select("file", "at"))
    jump, count = settled(candidates.select("file", "at", "next")), reached.count()
    while True:
        landed = reached.join(jump, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = settled(reached.union(landed.join(candidates, ["file", "at"], "left_semi")).distinct())
        if (now := reached.count()) == count:
            return reached
        count = now
        further = jump.select("file", F.col("at").alias("next"), F.col("next").alias("last"))
        jump = settled(jump.join(further, ["file", "next"]).select("file", "at", F.col("last").alias("next")))


def _off_the_chain(pieces: DataFrame) -> DataFrame:
    """The pieces that are no record of their own, with the place ``record`` at which their record starts.

    Only lengths move: offsets are added up within each block of a file, and from block to block.  Every record names
    its successor's offset, and what the chain from the start of the file visits are the records.
    """
    lengths = settled(pieces.select("file", "block", "row", "length", "wanted"))
    size = F.col("length") + len(OPENING)
    blocks = lengths.groupBy("file", "block").agg(F.sum(size).alias("size"))
    earlier = blocks.select("file", "block", (F.sum("size").over(Window.partitionBy("file").orderBy("block")) - F.col("size")).alias("earlier"))
    # Each piece follows a version line, but for the empty one before the first.
    within = F.sum(size).over(Window.partitionBy("file", "block").orderBy("row")) - size
    placed = settled(lengths.withColumn("within", within).join(earlier, ["file", "block"]).select(
        "file", "block", "row", "length", "wanted", (F.col("earlier") + F.col("within")).alias("at")))
    # Where each piece points to the next, all are reached from the first: only such runs are followed. A run ends
    # where a pointer leads elsewhere, and another starts at the place it leads to.
    order = Window.partitionBy("file", "block").orderBy("row")
    pointed = placed.withColumn("next", F.col("at") + F.col("wanted") + len(OPENING))
    following = F.lead("at").over(order)
    elsewhere = settled(pointed.withColumn("following", following).where("next is not null and not next <=> following").select(
        "file", F.col("next").alias("at"), F.lit(True).alias("target")).distinct())
    first = F.col("target").isNotNull() | F.col("next").isNull() | ~F.lag("next").over(order).eqNullSafe(F.col("at"))
    runs = pointed.join(sized(elsewhere), ["file", "at"], "left").withColumn("first", F.when(first, F.col("at"))).withColumn(
        "run", F.last("first", ignorenulls=True).over(order))
    runs = settled(runs.where("next is not null").select("file", "at", "next", "run"))
    chain = runs.groupBy("file", F.col("run").alias("at")).agg(F.max_by("next", "at").alias("next"))
    reached = _reachable(chain).select("file", F.col("at").alias("run"))
    records = runs.join(reached, ["file", "run"]).select("file", "at", F.col("at").alias("record"))
    open_ended = placed.join(records, ["file", "at"], "left").where("length > 0 and (record is null or wanted <> length)")
    owner = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    return settled(open_ended.select("file", "block", "row", "at", owner.alias("record")))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``head`` (the record's header lines) and ``payload`` of every record; no records if there are none.

    A version line inside a payload starts no record: only those on the chain of records from the start of each file
    count, and a payload that holds such lines is put together again.
    """
    pieces = _pieces(spark, [folder])
    place, torn = ["file", "block", "row"], _off_the_chain(pieces)
    found = pieces.where("length > 0").join(sized(torn.select(*place)), place, "left_anti").select("head", "value")
    if not torn.isEmpty():
        parts = F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"])
        joined = pieces.join(sized(torn.where("record is not null")), place).groupBy("file", "record").agg(
            F.min_by("head", "at").alias("head"), F.array_join(parts, OPENING).alias("value"))
        found = found.union(joined.select("head", "value"))
    body = F.expr(f"substring(value, length(head) + {len(CLOSING) + 1}, length(value) - length(head) - {2 * len(CLOSING)})")
    return found.select("head", body.alias("payload"))


def field(name: str, pattern: str = r"[^\r]*") -> Column:
    """A header field of ``head``, or null if it is missing."""
    value = F.regexp_extract("head", rf"(?m)^{name}: ({pattern})\r?$", 1)
    return F.when(value != "", value)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each page of the archives: size and digest of its full payload, and the page it revisits, if any."""
    number = lambda key: F.regexp_extract(field(key), r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    revisit = field("WARC-Type") == "revisit"
    return read_archives(spark, folder).select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(revisit, field("X-Payload-Length").cast("bigint")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring(field("WARC-Payload-Digest"), 6, 32)).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), F.when(revisit, number("WARC-Refers-To")).alias("refers_to"))
