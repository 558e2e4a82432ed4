"""Declared layouts of the ten raw ERP extracts.

A contract names the columns a table must carry (in declared order) and its
key columns.  Extracts may carry further columns; they are dropped by name when
landing, never matched by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    # Further columns the source system delivers with the extract (not declared, not landed).
    extras: tuple[str, ...] = ()
    # Whether a value may hold a line break. Extracts of codes and numbers alone are read in parallel.
    line_breaks: bool = True

    @property
    def schema(self) -> StructType:
        """All declared columns as nullable text, in declared order."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def extract_schema(self) -> StructType:
        """Declared and delivered extra columns as nullable text: the layout of a raw extract."""
        return StructType([StructField(c, StringType(), True) for c in self.columns + self.extras])

    @property
    def file_name(self) -> str:
        """Name of the CSV extract for this table, as the source system writes it."""
        return f"{self.name.upper()}.csv"


# Declared columns and keys of the ERP extracts, in the source system's order.
VBAK = TableContract(
    "vbak",
    ("MANDT", "VBELN", "ERDAT", "AUART", "VKORG", "VTWEG", "SPART", "NETWR", "WAERK", "KUNNR", "BSTNK"),
    ("VBELN",),
    ("TELF1", "BNAME", "ERNAM", "AEDAT"),
)
VBEP = TableContract(
    "vbep",
    ("MANDT", "VBELN", "POSNR", "ETENR", "EDATU", "WMENG", "BMENG", "VRKME", "MEINS"),
    ("VBELN", "POSNR", "ETENR"),
    line_breaks=False,
)
VBAP = TableContract(
    "vbap",
    ("MANDT", "VBELN", "POSNR", "MATNR", "WERKS", "PSTYV", "ABGRU", "KWMENG", "VRKME", "MEINS",
     "NETPR", "NETWR", "WAERK", "PRCTR", "ARKTX", "EKGRP"),
    ("VBELN", "POSNR"),
    ("AEDAT",),
)
MARC = TableContract("marc", ("MANDT", "MATNR", "WERKS", "DISPO", "PRCTR", "EKGRP", "DISMM"), ("MATNR", "WERKS"),
                     line_breaks=False)
MARA = TableContract("mara", ("MANDT", "MATNR", "MEINS", "MATKL", "MTART", "SPART"), ("MATNR",), ("ERNAM", "AENAM"))
MAKT = TableContract("makt", ("MANDT", "MATNR", "SPRAS", "MAKTX"), ("MATNR", "SPRAS"), ("MAKTG",))
MBEW = TableContract("mbew", ("MANDT", "MATNR", "BWKEY", "VERPR", "STPRS", "BKLAS", "VPRSV"), ("MATNR", "BWKEY"),
                     line_breaks=False)
MVKE = TableContract(
    "mvke", ("MANDT", "MATNR", "VKORG", "VTWEG", "DWERK", "VRKME", "MVGR2"), ("MATNR", "VKORG", "VTWEG"),
    line_breaks=False,
)
MARM = TableContract("marm", ("MANDT", "MATNR", "MEINH", "UMREZ", "UMREN"), ("MATNR", "MEINH"), line_breaks=False)
CEPC = TableContract(
    "cepc",
    ("MANDT", "PRCTR", "DATBI", "KOKRS", "DATAB", "ABTEI", "NPRCTR", "SPRAS"),
    ("PRCTR", "DATBI", "KOKRS"),
    ("VERAK", "VERAK_USER", "NAME1", "NAME2", "NAME3", "NAME4", "USNAM"),
)

# Landing order of the daily refresh.
RAW_CONTRACTS: tuple[TableContract, ...] = (VBAK, VBEP, VBAP, MARC, MARA, MAKT, MBEW, MVKE, MARM, CEPC)
CONTRACTS: dict[str, TableContract] = {c.name: c for c in RAW_CONTRACTS}

# Lineage columns added when landing an extract.
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
PROCESSED_AT = "_processed_at"


def contract(name: str) -> TableContract:
    try:
        return CONTRACTS[name.lower()]
    except KeyError:
        raise KeyError(f"no contract for table {name!r}; known: {sorted(CONTRACTS)}") from None
