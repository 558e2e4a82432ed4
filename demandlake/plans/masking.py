"""Jobs that pseudonymise the master data and publish the report's filter domains."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators import pseudonymize as ps
from demandlake.operators.gold import DEFAULT_ORDER_TYPES
from demandlake.operators.quality import union_all
from demandlake.operators.upsert import latest_headers
from demandlake.plans.context import raw_tables
from demandlake.session import checkpoint_root, scratch_folder
from demandlake.sources.csv_files import blanks_for_nulls, csv_export

# Joins that must give the same row count before and after pseudonymisation:
# name, left table, right table, [(left column, right column), ...].
PRESERVED_JOINS = (
    ("marc_mara", "marc", "mara", (("MATNR", "MATNR"),)),
    ("marc_makt", "marc", "makt", (("MATNR", "MATNR"),)),
    ("marc_mbew", "marc", "mbew", (("MATNR", "MATNR"), ("WERKS", "BWKEY"))),
    ("mvke_marc", "mvke", "marc", (("MATNR", "MATNR"), ("DWERK", "WERKS"))),
    ("marm_mara", "marm", "mara", (("MATNR", "MATNR"),)),
)


def material_domain(tables) -> DataFrame:
    material = ps.DOMAIN_BY_NAME["material"]
    return ps.key_domain([(tables[t], c) for t, c in material.sources])


def key_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-blank material numbers across the six material tables."""
    return material_domain(raw_tables(spark, source_dir))


def build_pseudonym_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(value, label)`` for every material number: ``MAT-`` and its zero-padded rank."""
    material = ps.DOMAIN_BY_NAME["material"]
    return ps.label_values(material_domain(raw_tables(spark, source_dir)), material.prefix, material.width)


def pseudonymise(spark: SparkSession, source_dir: str):
    raw = raw_tables(spark, source_dir)
    return ps.anonymize_master_data(raw)


def write_pseudonymised(tables: dict[str, DataFrame], maps: DataFrame, target_dir: str, parallelism: int = 4) -> None:
    """Each rewritten table as ``<TABLE>.csv`` and the filter domains as JSON, under ``target_dir``.

    The writes are independent Spark jobs submitted concurrently.
    """
    def write_table(name: str) -> None:
        csv_export(tables[name], os.path.join(target_dir, f"{name.upper()}.csv"))

    def write_domains() -> None:
        ps.filter_domains(maps, DEFAULT_ORDER_TYPES).coalesce(1).write.mode("overwrite").json(
            os.path.join(target_dir, "filter_domains.json")
        )

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(write_table, name) for name in tables] + [pool.submit(write_domains)]
        for f in futures:
            f.result()


def anonymize_master_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymise the seven master tables, write them as CSV with the filter domains, return the maps."""
    tables, maps = pseudonymise(spark, source_dir)
    write_pseudonymised(tables, maps, scratch_folder(spark, "pseudonymised"))
    return maps


def anonymize_order_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymise the order extracts and the master data they refer to, and write all of them as CSV.

    Returns every item with its new identifiers, and its customer and sales organisation from the order's header.
    The written extracts can be shared and land in a daily refresh like the original ones.
    """
    raw = raw_tables(spark, source_dir)
    checkpoint_root(spark)
    maps = ps.build_pseudonym_maps(raw, ps.DOMAINS + ps.ORDER_DOMAINS).checkpoint()
    masters, _ = ps.anonymize_master_data(raw, maps, unmapped="null")
    orders = ps.anonymize_order_extracts(raw, maps)
    orders = {t: df.checkpoint() for t, df in orders.items()}  # written below and read again for the result
    write_pseudonymised({**masters, **orders}, maps, scratch_folder(spark, "pseudonymised"))
    headers = latest_headers(orders["vbak"]).select("VBELN", "KUNNR", "VKORG")
    return orders["vbap"].join(headers, "VBELN", "left").select("VBELN", "POSNR", "KUNNR", "VKORG", "MATNR", "WERKS", "PRCTR", "ARKTX", "KWMENG")


def apply_pseudonym_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The material-plant table with labelled material, plant and profit centre and hashed MRP controller."""
    tables, _ = pseudonymise(spark, source_dir)
    return tables["marc"].select("MANDT", "MATNR", "WERKS", "DISPO", "PRCTR", "EKGRP", "DISMM")


def hash_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct MRP controller code (NULL read as '') and its 12-digit hash."""
    codes = blanks_for_nulls(raw_tables(spark, source_dir)["marc"].select("DISPO")).distinct()
    return codes.select(F.col("DISPO").alias("value"), ps.hash_expr("DISPO").alias("hashed"))


def blank_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profit-centre table with its personal columns blanked."""
    cepc = raw_tables(spark, source_dir)["cepc"]
    for _, cols in ps.BLANKED_IF_PRESENT:
        cepc = ps.blank_columns(cepc, cols, create=False)
    return cepc


def generic_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Material texts with labelled material numbers and ``Product <label>`` descriptions."""
    raw = raw_tables(spark, source_dir)
    makt = blanks_for_nulls(raw["makt"])
    labelled = ps.apply_pseudonym_map(makt, "MATNR", build_pseudonym_map(spark, source_dir))
    return ps.generic_descriptions(labelled).select("MANDT", "MATNR", "SPRAS", "MAKTX", "MAKTG")


def filter_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    _, maps = pseudonymise(spark, source_dir)
    return ps.filter_domains(maps, DEFAULT_ORDER_TYPES)


def join_row_count(left: DataFrame, right: DataFrame, pairs) -> DataFrame:
    """Rows an inner join would give, without building the pairs: the sum over keys of left x right counts.

    Keys that are NULL or '' in any column are excluded on both sides.
    """
    def per_key(df: DataFrame, columns, side: str) -> DataFrame:
        usable = F.lit(True)
        for c in columns:
            usable = usable & F.col(c).isNotNull() & (F.col(c) != "")
        keyed = df.where(usable).select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(columns)])
        return keyed.groupBy(*[f"k{i}" for i in range(len(columns))]).agg(F.count(F.lit(1)).alias(side))

    lhs = per_key(left, [a for a, _ in pairs], "l")
    rhs = per_key(right, [b for _, b in pairs], "r")
    keys = [f"k{i}" for i in range(len(pairs))]
    return lhs.join(rhs, keys, "inner").agg(F.coalesce(F.sum(F.col("l") * F.col("r")), F.lit(0)).alias("rows"))


def pseudonym_join_preservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join row counts of five master-data joins on the raw and on the pseudonymised tables."""
    raw = raw_tables(spark, source_dir)
    rewritten, _ = pseudonymise(spark, source_dir)
    frames = []
    for name, left, right, pairs in PRESERVED_JOINS:
        before = join_row_count(raw[left], raw[right], pairs).select(F.col("rows").alias("before"))
        after = join_row_count(rewritten[left], rewritten[right], pairs).select(F.col("rows").alias("after"))
        frames.append(
            before.select(F.lit(name).alias("join"), "before", after.select("after").scalar().alias("after"))
        )
    return union_all(frames)
