"""Vector groups, ranked search and conversation tries on small made-up rows, against plain Python."""

import collections
import math
import random
import re

import numpy as np

from demandlake.llm import prefix_trie as trie
from demandlake.llm import similar_vectors as similar
from demandlake.llm.buffers import shingle_hashes, word_hashes
from demandlake.llm.lexical_search import lexical_search


def vectors(rng):
    """Groups of nearby vectors around random centres, some of them larger than a block in the test, and odd rows."""
    rows = []
    for size, spread in ((90, 0.05), (40, 0.12), (1, 0), (1, 0), (30, 0.16)):
        centre = rng.normal(size=16)
        rows += [list(map(float, centre / np.linalg.norm(centre) + rng.normal(0, spread / 2, 16))) for _ in range(size)]
    rows += [list(map(float, rng.normal(size=16))) for _ in range(200)]
    return rows + [rows[0], [2 * v for v in rows[0]], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [math.inf] * 16, rows[0][:5]]


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 32)  # so that buckets are compared in several blocks
    rows = [(1000 - i, v) for i, v in enumerate(vectors(np.random.default_rng(1)))]
    usable = {i: np.pad(np.array(v, float), (0, 16 - len(v))) for i, v in rows
              if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = {i: [j for j, b in usable.items() if i != j and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9] for i, a in usable.items()}
    least = {i: i for i, _ in rows}
    for _ in rows:
        least |= {i: min([least[i], *(least[j] for j in near)]) for i, near in links.items()}
    frame = spark.createDataFrame([(i, v, "x", 0) for i, v in rows] + [(None, rows[0][1], "x", 0)], "vec_id int, embedding array<double>, h string, node int")
    got = {r["vec_id"]: tuple(r)[1:] for r in similar.similar_vectors(frame).collect()}
    assert got.pop(None) == (0, None, False)
    assert got == {i: (len(links.get(i, [])), least[i], least[i] == i) for i, _ in rows}
    assert max(n for n, _, _ in got.values()) > 64
    assert similar.similar_vectors(frame.limit(0)).count() == 0


def test_codes_grow_with_the_number_of_vectors():
    for n in (0, 10, 10**5, 10**9):
        bits, tables = similar.code_plan(n)
        miss = (1 - (1 - math.acos(0.9) / math.pi) ** bits) ** tables
        assert n / 2**bits <= similar.BUCKET and miss <= similar.MISS


def ranked(documents, items, k):
    """The documented score, spelled out."""
    def terms(text):
        return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, collections.Counter(terms(t))) for i, t in documents]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, out = collections.Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scores += [(-score, doc)] if score > 0 and doc is not None else []
        out += [(item, place, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_matches_plain_scores(spark):
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(60)] + ["The", "of"] * 20
    documents = [(i, " ".join(rng.choices(words, k=rng.choice((1, 5, 40, 400))))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, "..!"), (303, documents[0][1]), (303, documents[0][1]), (None, documents[1][1]), (304, "w1é " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)] + [(30, None), (31, "!"), (32, "unknown"), (33, "w1é W1é")]
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id int, text string, term string, item int").repartition(5)
    asked = spark.createDataFrame([*items, items[0], (None, "w1é")], "item_id int, text string")
    expected = ranked(documents, items, 10)
    assert sorted(map(tuple, lexical_search(docs, asked).collect())) == expected
    assert sorted(map(tuple, lexical_search(docs, asked, index_terms=40).collect())) == expected
    assert lexical_search(docs.limit(0), asked).count() == lexical_search(docs, asked.limit(0)).count() == 0


def nodes_of(conversations):
    """Every node by brute force: (smallest member, depth, parent's, members, children, leaves, saved words)."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = (collections.Counter() for _ in range(3))
    children.update(k[:-1] for k in members if k)
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].split()) if k else 0
    return sorted((min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k]) for k, m in members.items())


def test_trie_of_conversations(spark):
    # Made-up chats; two of them are long enough to spread over several tasks, and share all but their last turn.
    rng = random.Random(2)
    talks = {i: [(rng.choice("ua"), f"so {rng.randrange(2)}") for _ in range(rng.randrange(1, 6))] for i in range(120)}
    talks[500] = [("u", f"turn {i % 7}") for i in range(900)]
    talks[501] = [*talks[500][:-1], ("a", "another end")]
    talks[502] = [("", ""), ("u", "")]
    rows = [(c, t, role or None, text or None, 1) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows[0] = (rows[0][0], None, *rows[0][2:])
    turns = spark.createDataFrame([*rows, (None, 0, "u", "nobody's", 1)], "conv_id int, turn int, role string, text string, depth int").repartition(3)
    found = trie.prefix_trie(turns, spark.createDataFrame([(700,), (0,), (None,)], "conv_id int"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.nodes.select(columns).collect()) == nodes_of(talks | {700: []})
    assert {r["conv_id"]: r["depth"] for r in found.ends.collect()} == {c: len(t) for c, t in talks.items()} | {700: 0}
    assert trie.prefix_trie(turns.limit(0)).nodes.count() == 0


def test_end_digests_list_ids_in_order(spark):
    import hashlib

    ends = spark.createDataFrame([(i, 1 + (i > 990), 5, 6) for i in range(1000)], "conv_id bigint, depth bigint, h bigint, g bigint").repartition(4)
    got = {r["depth"]: r["ends_sha256"] for r in trie.end_digests(ends).collect()}
    assert got == {d: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for d, ids in ((1, range(991)), (2, range(991, 1000)))}


def test_long_words_and_texts_hash_alike_in_pieces(monkeypatch):
    data = np.frombuffer(("é" * 90 + " Ab, c " + "x" * 50 + " the end of it all").encode(), np.uint8)
    offsets = np.array([0, 120, 190, len(data)])
    whole = [*word_hashes(data, offsets), *shingle_hashes(*word_hashes(data, offsets), 3)]
    monkeypatch.setattr("demandlake.llm.buffers.PIECE_BYTES", 8)
    pieces = [*word_hashes(data, offsets), *shingle_hashes(*word_hashes(data, offsets), 3)]
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces, strict=True))
