"""All stages of the corpus pipeline on small made-up tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from demandlake.session import scratch_folder

pipeline = pytest.importorskip("corpus_pipeline")

WORDS = {"en": "the and of with this that have from they will would there their what about which when make like time", "fr":
         "le la les des une dans pour que qui avec sur pas plus par nous vous leur mais comme tout"}


def prose(lang, seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


def test_stages_keep_what_they_should(spark):
    passage = prose("en", 9999, 14)
    texts = [("en", prose("en", i)) for i in range(300)] + [("fr", prose("fr", i)) for i in range(300)]
    texts += [("en", texts[5][1]), ("en", texts[6][1] + " end"), ("en", prose("en", 700) + " " + passage), (None, None), ("en", "12 !")]
    rows = [(i, t, lang, "web" if i % 3 else None, len(t or ""), "old", 0.5) for i, (lang, t) in enumerate(texts)]
    folder = scratch_folder(spark, "pipeline-test")
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, shard string, score double")
    documents.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    kept, docs = {}, documents
    for name, stage in pipeline.STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
        assert docs.columns == documents.columns or name == "shards"
    assert len(kept["language"] & set(range(300))) > 290 and len(kept["language"] & set(range(300, 600))) < 10
    assert not {603, 604} & kept["language"]
    assert kept["language"] - kept["near_copies"] == {600, 601} and kept["near_copies"] - kept["decontamination"] == {602}
    assert kept["shards"] == kept["mix"] <= kept["decontamination"]
    assert docs.schema["shard"].dataType.simpleString() == "int" and docs.where(F.col("shard").isNull()).count() == 0
