"""Corpus operators on small made-up rows, against plain Python or exact round trips."""

import collections
import json
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.llm import language, quality
from demandlake.llm import near_copies as near
from demandlake.llm.chat import chat_lines
from demandlake.llm.decontaminate import contamination, without_contaminated
from demandlake.llm.licenses import license_scan
from demandlake.llm.mixing import mix_plan, mixed
from demandlake.llm.near_copies import near_copies, one_of_each
from demandlake.llm.sharding import assign_slots, shard_documents, shard_positions
from demandlake.llm.top_vectors import top_vectors
from demandlake.llm.warc import OPENING, page_records, read_archives, write_archives
from demandlake.session import scratch_folder

DOCS = "doc_id bigint, text string, source string, word string, row int"
VOCABULARY = ["".join(random.Random(i).choices(string.ascii_lowercase + "éñ", k=4)) for i in range(500)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def words(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def frame(spark, texts, **more):
    """Documents with ids from 0 and columns whose names clash with working columns."""
    rows = [(i, t, more.get("source", {}).get(i, "a"), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *more.get("extra", [])], DOCS)


def runs(text, n=5):
    w = words(text)
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(7, 3000)
    return [None, "", "...", "Hello", prose(1, 60), "Á " + prose(1, 60).upper(), prose(1, 60), long, long + " end", long]


def test_contamination_marks_every_covered_word(spark, odd_texts):
    passage = prose(99, 14)
    texts = [*odd_texts, prose(3, 30) + "\n" + passage + ". " + prose(4, 9), "short item Here", passage + " " + passage]
    docs = frame(spark, texts, extra=[(4, odd_texts[4], "a", "x", 1), (None, passage, None, None, None)])
    items = spark.createDataFrame([(1, passage), (10, "SHORT item"), (2, None), (3, "!"), (1, passage)], "item_id int, text string")
    got = {r["doc_id"]: r for r in contamination(docs, items).collect()}
    assert (got[10]["n_words"], got[10]["n_hit"], got[10]["items"]) == (53, 14, ["1"])
    assert (got[11]["n_hit"], got[11]["items"], got[12]["n_hit"], got[None]["n_hit"]) == (2, ["10"], 28, 14)
    assert contamination(docs, items).count() == docs.count()
    split = contamination(docs, items, block_windows=2)
    assert sorted(map(str, split.collect())) == sorted(map(str, contamination(docs, items).collect()))
    clean = without_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 4
    assert contamination(docs.limit(0), items).count() == 0
    assert without_contaminated(docs, items.limit(0)).count() == docs.count()


def test_license_mentions_and_notices(spark, odd_texts):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files"
    texts = [*odd_texts, "MIT License and Apache-License; MIT license", notice, "public license general", "GNU General Public License"]
    got = {r["doc_id"]: r for r in license_scan(frame(spark, texts)).collect()}
    assert (got[10]["n_base"], got[10]["first_word"], got[10]["last_word"], got[10]["base_labels"]) == (3, 0, 5, "apache,mit")
    assert (got[11]["n_base"], got[11]["labels"]) == (0, "mit") and got[11]["score"] > 0.5
    assert (got[12]["labels"], got[12]["first_word"], got[12]["score"]) == ("", None, 0.0)
    assert (got[13]["base_labels"], got[13]["first_word"], got[0]["n_words"]) == ("gpl", 1, 0)
    assert license_scan(frame(spark, texts).limit(0)).count() == 0


def test_mix_reaches_targets_and_repeats_itself(spark):
    texts = [prose(i, 5 + i % 40) for i in range(900)] + [None, " "]
    docs = frame(spark, texts, source={i: "b" if i % 3 == 1 else None if i % 9 == 2 else "a" for i in range(900)})
    plan = mix_plan(docs)
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_plan(docs.repartition(5)).collect()))
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n / target - 1) < 0.03 and target <= 2 * size for (size, target), n in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(s for s, _ in taken))
    out = mixed(docs)
    assert out.columns == docs.columns and out.count() == sum(r["copies"] for r in rows)
    assert mix_plan(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [near.BUCKET, 3])
def test_near_copies_match_all_pairs(spark, odd_texts, monkeypatch, bucket):
    monkeypatch.setattr(near, "BUCKET", bucket)  # with 3, most buckets are compared in several blocks
    texts = list(odd_texts)
    for g in range(12):
        base = prose(100 + g, 120).split()
        for k in range(8):
            changed = list(base)
            for at in random.Random(g * 50 + k).sample(range(120), k // 2):
                changed[at] = "changed"
            texts.append(" ".join(changed))
    docs, sets = frame(spark, texts), [runs(t) for t in texts]
    links = {i: [j for j in range(len(texts)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
             for i in range(len(texts))}
    least = list(range(len(texts)))
    for _ in texts:
        least = [min([least[i], *(least[j] for j in links[i])]) for i in range(len(texts))]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies(docs).collect()}
    assert got == {i: (least[i], len(links[i])) for i in range(len(texts))}
    kept = one_of_each(docs.union(docs.where("doc_id = 4")))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least))
    assert near_copies(docs.limit(0)).count() == 0


def test_top_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 6).round(1)]) for i in range(400)]
    rows += [(400, None), (401, [None, 1.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, []), (405, rows[0][1]), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    x = {i: np.floor(1024 * np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and i < 400 or i == 405}
    x[404] = np.zeros(6)
    expected = [(q, k + 1, i, -s) for q in x if q % 100 == 0
                for k, (s, i) in enumerate(sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:10])]
    assert sorted(map(tuple, top_vectors(vectors, F.col("vec_id") % 100 == 0).collect())) == sorted(expected)
    assert top_vectors(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_archives_survive_records_inside_payloads(spark):
    # The third page holds a complete record of its own, made up for this test.
    fake = f"{OPENING}WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 2\r\n\r\nno\r\n\r\n"
    html = ["<p>é</p>", None, f"a\r\n\r\n{fake}{fake}b", "<p>é</p>", OPENING, "", fake]
    pages = spark.createDataFrame([(i, f"http://e/{i} x\r\ny", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    folder = scratch_folder(spark, "archives")
    write_archives(pages.coalesce(1), folder)
    assert sorted(r["payload"] for r in read_archives(spark, folder).collect()) == sorted(["", "", *(h for i, h in enumerate(html) if i not in (0, 1, 5) or i == 5)])
    got = {r["page_id"]: r for r in page_records(spark, folder).collect()}
    assert sorted(got) == list(range(7))
    assert (got[0]["record_type"], got[0]["refers_to"], got[0]["payload_bytes"]) == ("revisit", 3, 9)
    assert (got[1]["refers_to"], got[3]["record_type"], got[2]["payload_bytes"]) == (5, "response", len(html[2]))
    assert got[5]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_archives_of_several_blocks(spark):
    """Pages of two large files, read in many blocks; one quotes three records, made up for this test, across a block."""
    quoted = f"{OPENING}WARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 9000\r\n\r\n" + "z" * 9000
    html = [prose(i, 900) for i in range(120)]
    html[50] = quoted * 3
    pages = spark.createDataFrame([(i, "u", h, "x") for i, h in enumerate(html)], "page_id bigint, url string, html string, value string").coalesce(2)
    folder, before = scratch_folder(spark, "archives"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    write_archives(pages, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records = read_archives(spark, folder)
        assert records.rdd.getNumPartitions() > 10
        assert sorted(r["payload"] for r in records.collect()) == sorted(html)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    write_archives(pages.limit(0), empty := scratch_folder(spark, "archives"))
    assert page_records(spark, empty).count() == 0


def test_shards_are_even_gapless_and_stable(spark, odd_texts):
    docs = frame(spark, [*odd_texts, *(prose(i, 40) for i in range(2000))], extra=[(4, "same", "a", "x", 1)] * 900)
    rows = shard_positions(docs, 8).collect()
    places, load = collections.defaultdict(list), collections.Counter()
    for r in rows:
        places[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert len(rows) == docs.count() and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) < 1.03 * min(load.values())
    assert shard_documents(docs, 8).columns == [*docs.columns, "virtual_slot", "shard"]
    sizes = {s: 100 + s % 7 for s in range(800)}
    before = assign_slots(sizes, 8, slots=800)
    after = assign_slots(sizes, 10, before, slots=800)
    assert sum(after[s] != before[s] for s in sizes) < 0.25 * 800 and set(after.values()) == set(range(10))
    assert shard_positions(docs.limit(0), 8).count() == 0


def test_classifiers_on_held_out_texts(spark):
    kinds = {"xx": "the and of with", "yy": "der und ist für"}
    texts = [" ".join(random.Random(i).choices(kinds["xx" if i % 2 else "yy"].split() + VOCABULARY[:20], k=60)) for i in range(600)]
    rows = [(i, t, "xx" if i % 2 else "yy") for i, t in enumerate(texts)] + [(600, None, "xx"), (601, "12 !", "xx"), (602, "é" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    net = language.learn(docs, F.col("doc_id") < 400)
    got = {r["doc_id"]: r for r in language.identified(docs, net).collect()}
    assert np.mean([got[i]["lang"] == got[i]["lang_pred"] for i in range(400, 600)]) > 0.97
    assert got[600]["lang_pred"] == got[601]["lang_pred"] == "und" and 0 <= got[602]["score"] <= 1
    assert language.identified(docs, language.learn(docs.limit(0), F.lit(True))).count() == len(rows)
    noisy = docs.withColumn("text", F.expr("case when doc_id % 5 = 0 then upper(replace(text, ' ', '!! ')) else text end"))
    labels = noisy.selectExpr("doc_id", "int(doc_id % 5 > 0) as quality")
    judged = quality.scored(noisy, quality.learn(noisy, labels, F.col("doc_id") < 400)).where("doc_id between 400 and 599").collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] % 5 > 0) for r in judged]) > 0.97
    assert quality.learn(noisy, labels.limit(0), F.lit(True)) is None


def test_chat_lines_order_and_validate(spark):
    # Made-up chat turns.
    rows = [(1, 0, "tool", "4", "c1", None, None), (1, 1, "user", "2+2?", None, None, None), (1, 2, "assistant", None, "c1", "add", '{"b":2, "a":2}'),
            (1, 3, "assistant", None, "c2", "add", '{"a":"2"}'), (2, 0, "tool", "?", "c1", None, None), (None, 0, "assistant", None, None, "add", "{")]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, call_id string, tool string, arguments string")
    number = {"type": "integer"}
    schema = {"add": {"type": "object", "required": ["a", "b"], "properties": {"a": number, "b": number}}}
    got = chat_lines(messages, schema).orderBy("conv_id", "turn_order", "after", "turn").collect()
    assert [r["status"] for r in got] == ["invalid", "message", "answered", "result", "invalid", "orphan"]
    assert got[2]["line"] == '{"arguments":{"a":2,"b":2},"call_id":"c1","role":"assistant","tool":"add"}'
    assert got[4]["problem"] == "b: missing; a: not integer"


def test_chat_arguments_that_are_no_json(spark):
    # Made-up calls: half a surrogate pair, numbers that JSON lacks, deep nesting, and a schema with two types.
    texts = ['{"a":"\\ud83d"}', '{"a":NaN}', '{"a":1e999}', "[" * 100_000 + "]" * 100_000, '{"a":null}', '{"a":true}', None]
    rows = [(1, i, "assistant", None, f"c{i}", "add", t, "x") for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, call_id string, tool string, arguments string, line string")
    schemas = {"add": {"type": "object", "properties": {"a": {"type": ["integer", "null"]}}}}
    got = chat_lines(messages.union(messages.limit(1)), schemas).orderBy("turn").collect()[1:]
    assert [r["problem"] for r in got] == ["arguments: not JSON"] * 3 + ["arguments: nested too deeply", None, "a: not integer or null", None]
    assert [json.loads(r["line"], parse_constant=pytest.fail)["arguments"] for r in got[:3]] == texts[:3]
    assert chat_lines(messages.limit(0), schemas).count() == 0


def test_queries_in_blocks_give_the_same_vectors(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vectors = spark.createDataFrame([(i, list(map(float, rng.normal(0, 0.3, 5)))) for i in range(300)], "vec_id int, embedding array<double>")
    once = sorted(map(tuple, top_vectors(vectors, F.col("vec_id") % 10 == 0).collect()))
    monkeypatch.setattr("demandlake.llm.top_vectors.QUERY_BLOCK", 7)
    assert sorted(map(tuple, top_vectors(vectors, F.col("vec_id") % 10 == 0).collect())) == once and len(once) == 300
