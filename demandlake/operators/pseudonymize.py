"""Consistent pseudonymisation of the master data.

Identifiers are replaced by labels that rank each domain's distinct values in
binary text order (``MAT-000001`` for the smallest material number), so every
table that shares a value gets the same label and joins keep matching.  MRP
controllers are replaced by a truncated unsalted SHA-256 and personal columns
are blanked.  This is pseudonymisation, not anonymisation: labels keep the sort
order of the values, and values missing from a map (a profit centre that the
profit-centre table does not list, or '') pass through in clear.

Maps are DataFrames of ``(domain, value, label)``.  They are built with a
distributed ranking and applied with joins, so no domain ever passes through
the driver or a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.functions.formatting import zero_padded_label
from demandlake.functions.hashing import hash_column as hash_expr
from demandlake.operators.quality import union_all
from demandlake.operators.ranking import global_positions
from demandlake.sources.csv_files import blanks_for_nulls


@dataclass(frozen=True)
class Domain:
    """A family of identifiers labelled together: where values are found, where labels are applied."""

    name: str
    prefix: str
    width: int
    sources: tuple[tuple[str, str], ...]
    targets: tuple[tuple[str, str], ...]


# Pseudonymisation policy: label prefix and width, the (table, column) pairs whose values
# form each domain, and the (table, column) pairs rewritten with its labels.
MATERIAL_TABLES = ("mara", "marc", "makt", "mbew", "mvke", "marm")
DOMAINS = (
    Domain("material", "MAT-", 6, tuple((t, "MATNR") for t in MATERIAL_TABLES),
           tuple((t, "MATNR") for t in MATERIAL_TABLES)),
    Domain("plant", "PLNT-", 2, (("marc", "WERKS"), ("mbew", "BWKEY"), ("mvke", "DWERK")),
           (("marc", "WERKS"), ("mbew", "BWKEY"), ("mvke", "DWERK"))),
    Domain("profit_center", "PC-", 4, (("cepc", "PRCTR"),), (("cepc", "PRCTR"), ("marc", "PRCTR"))),
    Domain("segment", "SEG-", 3, (("cepc", "NPRCTR"),), (("cepc", "NPRCTR"),)),
    Domain("sales_org", "SORG-", 2, (("mvke", "VKORG"),), (("mvke", "VKORG"),)),
)
DOMAIN_BY_NAME = {d.name: d for d in DOMAINS}
# Identifiers of the order tables, labelled besides the master data's.
ORDER_DOMAINS = (
    Domain("order", "ORD-", 9, (("vbak", "VBELN"), ("vbap", "VBELN"), ("vbep", "VBELN")),
           (("vbak", "VBELN"), ("vbap", "VBELN"), ("vbep", "VBELN"))),
    Domain("customer", "CUST-", 4, (("vbak", "KUNNR"),), (("vbak", "KUNNR"),)),
)
# Order columns that take the labels of a master-data domain, and columns blanked.
ORDER_TARGETS = (("material", "vbap", "MATNR"), ("plant", "vbap", "WERKS"), ("profit_center", "vbap", "PRCTR"),
                 ("sales_org", "vbak", "VKORG"))
BLANKED_ORDERS = ("TELF1", "BNAME", "ERNAM", "BSTNK")
ORDER_TABLES = ("vbak", "vbap", "vbep")
MASTER_TABLES = ("mara", "marc", "makt", "mbew", "mvke", "marm", "cepc")
# Columns replaced by their hash, and personal columns blanked (created when absent, or only when present).
HASHED_COLUMNS = (("marc", "DISPO"),)
BLANKED_CREATE = (("mara", ("ERNAM", "AENAM")),)
BLANKED_IF_PRESENT = (("cepc", ("VERAK", "VERAK_USER", "NAME1", "NAME2", "NAME3", "NAME4", "USNAM")),)


def key_domain(columns: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct non-blank values of one identifier across several table columns (NULL read as '')."""
    values = union_all(df.select(F.col(c).alias("value")) for df, c in columns)
    return values.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def label_values(values: DataFrame, prefix: str, width: int) -> DataFrame:
    """``(value, label)``: the prefix followed by each distinct value's 1-based rank in binary text order."""
    ranked = global_positions(values.select("value"), [F.col("value").asc()], "rank")
    return ranked.select("value", zero_padded_label(prefix, "rank", width).alias("label"))


def build_pseudonym_maps(tables: Mapping[str, DataFrame] | object, domains: Iterable[Domain] = DOMAINS
                         ) -> DataFrame:
    """``(domain, value, label)`` for several domains, ranked in one distributed sort.

    Values are ordered by (domain, value); a value's label rank is its global
    position minus the position where its domain starts.
    """
    domains = list(domains)
    values = union_all(
        key_domain([(tables[t], c) for t, c in d.sources]).select(F.lit(d.name).alias("domain"), "value")
        for d in domains
    ).distinct()
    ranked = global_positions(values, [F.col("domain").asc(), F.col("value").asc()], "position")
    starts = ranked.groupBy("domain").agg(F.min("position").alias("start"))
    # One row per domain: a bounded broadcast.
    ranked = ranked.join(F.broadcast(starts), "domain").withColumn("rank", F.col("position") - F.col("start") + 1)
    label = F.lit(None).cast("string")
    for d in domains:
        label = F.when(F.col("domain") == d.name, zero_padded_label(d.prefix, "rank", d.width)).otherwise(label)
    return ranked.select("domain", "value", label.alias("label"))


def domain_map(maps: DataFrame, domain: str) -> DataFrame:
    return maps.where(F.col("domain") == domain).select("value", "label")


def apply_pseudonym_map(df: DataFrame, column: str, mapping: DataFrame, unmapped: str = "keep") -> DataFrame:
    """Replace mapped values of ``column`` by their labels; no-op if the column is absent.

    Values without a label are kept, or become NULL with ``unmapped="null"``,
    so that an identifier missing from the map is not published in clear.

    ``mapping`` has ``(value, label)`` with distinct values, so the left join
    never multiplies rows.
    """
    if column not in df.columns:
        return df
    if unmapped not in ("keep", "null"):
        raise ValueError(f"unmapped is 'keep' or 'null', not {unmapped!r}")
    label = F.col("__label") if unmapped == "null" else F.coalesce(F.col("__label"), F.col(column))
    lookup = mapping.select(F.col("value").alias("__value"), F.col("label").alias("__label"))
    joined = df.join(lookup, df[column] == lookup["__value"], "left")
    return joined.select(
        *[label.alias(c) if c == column else F.col(c) for c in df.columns]
    )


def hash_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by the first 12 hex digits of its SHA-256; blanks stay blank."""
    if column not in df.columns:
        return df
    return df.withColumn(column, hash_expr(column))


def blank_columns(df: DataFrame, columns: Iterable[str], create: bool = False) -> DataFrame:
    """Set personal columns to ''; absent ones are created only with ``create``."""
    blank = {c: F.lit("") for c in columns if create or c in df.columns}
    return df.withColumns(blank)


def generic_descriptions(makt: DataFrame) -> DataFrame:
    """Material texts replaced by ``Product <MATNR>`` in every language (apply the material map first)."""
    text = F.concat(F.lit("Product "), F.col("MATNR"))
    return makt.withColumns({"MAKTX": text, "MAKTG": text})


def anonymize_master_data(tables: Mapping[str, DataFrame] | object, maps: DataFrame | None = None,
                          unmapped: str = "keep") -> tuple[dict[str, DataFrame], DataFrame]:
    """Rewrite the seven master tables consistently; returns the rewritten tables and the maps.

    Tables are read as raw exports (NULL as '').  Pass ``maps`` to reuse
    labels from an earlier run; by default they are built from these tables.
    With ``unmapped="null"`` identifiers without a label become NULL instead of
    passing through.
    """
    raw = {t: blanks_for_nulls(tables[t]) for t in MASTER_TABLES}
    if maps is None:
        maps = build_pseudonym_maps(raw)
    out = dict(raw)
    for d in DOMAINS:
        mapping = domain_map(maps, d.name)
        for t, c in d.targets:
            out[t] = apply_pseudonym_map(out[t], c, mapping, unmapped)
    for t, c in HASHED_COLUMNS:
        out[t] = hash_column(out[t], c)
    for t, cols in BLANKED_CREATE:
        out[t] = blank_columns(out[t], cols, create=True)
    for t, cols in BLANKED_IF_PRESENT:
        out[t] = blank_columns(out[t], cols, create=False)
    out["makt"] = generic_descriptions(out["makt"])
    return out, maps


def anonymize_order_extracts(tables: Mapping[str, DataFrame] | object, maps: DataFrame) -> dict[str, DataFrame]:
    """Rewrite headers, items and schedule lines with the labels of ``maps`` (all of ``DOMAINS`` and ``ORDER_DOMAINS``).

    An identifier without a label, '' included, becomes NULL, so none is ever shown in clear.  Item texts are made
    from the new material number, and contact fields and free references of the headers are blanked.  Order and
    customer maps grow with the orders; they are joined like any large table.
    """
    out = {t: tables[t] for t in ORDER_TABLES}
    targets = [(d.name, t, c) for d in ORDER_DOMAINS for t, c in d.targets] + list(ORDER_TARGETS)
    for domain, t, c in targets:
        out[t] = apply_pseudonym_map(out[t], c, domain_map(maps, domain), unmapped="null")
    out["vbak"] = blank_columns(out["vbak"], BLANKED_ORDERS)
    out["vbap"] = out["vbap"].withColumn("ARKTX", F.concat(F.lit("Product "), F.col("MATNR")))
    return out


def filter_domains(maps: DataFrame, order_types: Iterable[str]) -> DataFrame:
    """Filter domains of the report: plant labels and order types listed, every map's size.

    Only the plant list is collected into an array (plants are a small
    catalogue); the other domains report their sizes.
    """
    sizes = maps.groupBy("domain").agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list(F.when(F.col("domain") == "plant", F.col("label")))).alias("plant_labels"),
    )
    # Every domain has a row, also one without values.
    names = F.array(*[F.lit(d) for d in ("plant", "material", "profit_center", "segment")])
    domains = maps.sparkSession.range(1).select(F.explode(names).alias("domain"))
    labels = F.coalesce("plant_labels", F.array().cast("array<string>"))
    listed = domains.join(sizes, "domain", "left").select(
        "domain", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), F.when(F.col("domain") == "plant", labels).alias("labels"))
    types = sorted(order_types)
    order_type_row = maps.sparkSession.createDataFrame(
        [("order_type", len(types), types)], "domain string, size bigint, labels array<string>"
    )
    return listed.unionByName(order_type_row)
