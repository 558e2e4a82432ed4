"""Find licence notices in files through a positional index of rare licence words.

Each template (a notice, or a short phrase that names a licence) is indexed by
its words of highest inverse document frequency over the files, with their
positions.  A file's word that is in the index proposes where the template
would start; the other indexed words are looked up at their relative positions,
and the template's key phrase must stand at its place.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.words import END, placed_words, stands_at, words_and_end


@dataclass(frozen=True)
class Template:
    """``notice`` is looked for loosely, ``key`` (a part of it) word by word; ``base`` marks plain mentions."""

    label: str
    notice: str
    key: str
    base: bool = False


TEMPLATES = (
    # Plain mentions of a licence.
    Template("mit", "mit license", "mit license", base=True),
    Template("apache", "apache license", "apache license", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("lgpl", "lesser general public license", "lesser general public license"),
    Template("agpl", "affero general public license", "affero general public license"),
    Template("bsd", "bsd license", "bsd license"),
    Template("cc", "creative commons attribution", "creative commons attribution"),
    # Opening sentences of the licences' own notices.
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
             " associated documentation files", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"
             " is hereby granted", "permission to use copy modify"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
)

POSTINGS = 6
"""Words of highest inverse document frequency that index a template."""

LEAST_SCORE = 0.6
"""Share of a template's indexed word weight that has to stand at the right relative positions."""


_INDEX_SCHEMA = ("array<struct<word:string, offset:int, label:string, base:boolean, key:array<string>, key_at:int,"
                 " rare:array<string>, offsets:array<int>, weights:array<double>>>")


def _index(files: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """One row per indexed word of a template. As large as the templates, never as the files."""
    known = sorted({w for t in templates for w in t.notice.split()})
    # The intersection holds a word once per file, and END once for every file.
    present = F.array_intersect("words", F.array(*map(F.lit, [*known, END])))
    uses = dict(files.select(F.explode(present).alias("word")).groupBy("word").count().collect())
    idf = {w: math.log((uses.get(END, 0) + 2) / (uses.get(w, 0) + 1)) + 0.01 for w in known}
    entries = []
    for t in templates:
        notice, key = t.notice.split(), t.key.split()
        key_at = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
        rarest = sorted(range(len(notice)), key=lambda i: (-idf[notice[i]], i))[:POSTINGS]
        total = sum(idf[notice[i]] for i in rarest)
        entries += [{"word": notice[i], "offset": i, "label": t.label, "base": t.base, "key": key, "key_at": key_at,
                     "rare": [notice[j] for j in rarest], "offsets": rarest, "weights": [idf[notice[j]] / total for j in rarest]}
                    for i in rarest]
    return files.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(entries)), _INDEX_SCHEMA)))


def license_scan(files: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per file: its licence mentions and labels.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of plain base mentions),
    ``first_word`` and ``last_word`` (their smallest and largest start, from 0,
    or null), ``base_labels``, ``labels`` (comma-joined, sorted; empty if none)
    and ``score`` (best share of a template found, 0 if none).  Null texts have
    no words.  Repeated rows keep a row each.
    """
    rows = files.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("digest"),
                        words_and_end(F.col(text_col)).alias("words"))
    # Every file has one END, so it stays in the result without a licence.
    end = files.sparkSession.range(1).select(F.lit(END).alias("word"))
    index = _index(rows, templates).unionByName(end, allowMissingColumns=True)
    start = F.col("at") - F.col("offset")
    # Plain look-ups, as a lambda would take the join out of Spark's generated code and copy the words for each row.
    found = sum((F.when(F.get("words", start + F.get("offsets", F.lit(i))) == F.get("rare", F.lit(i)),
                        F.get("weights", F.lit(i))).otherwise(0.0) for i in range(POSTINGS)), F.lit(0.0))
    placed = placed_words(rows, "doc", "digest", "words").join(F.broadcast(index), "word").where(
        F.col("label").isNull() | stands_at(F.col("words"), start + F.col("key_at"), F.col("key")))
    scored = placed.select("doc", "digest", F.when(F.col("label").isNull(), F.col("at")).alias("n_words"), "label",
                           F.when(F.col("base"), F.struct(start.alias("start"), "label")).alias("place"), found.alias("score")
                           ).where(F.col("label").isNull() | (F.col("score") >= LEAST_SCORE))
    grouped = scored.groupBy("doc", "digest").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.count("n_words").cast("int").alias("copies"),
        F.collect_set("place").alias("places"), F.collect_set("label").alias("labels"), F.max("score").alias("score"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return grouped.select(
        F.col("doc").alias(id_col), "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").cast("bigint").alias("first_word"), F.array_max("places.start").cast("bigint").alias("last_word"),
        listed(F.col("places.label")).alias("base_labels"), listed(F.col("labels")).alias("labels"),
        F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
