"""Spelling variants, benchmark passages and conversation openings against plain versions, on rows invented for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from chargeline.llm import contamination
from chargeline.llm.contamination import find_passages, remove_passages
from chargeline.llm.conversation_trie import shared_prefixes
from chargeline.llm.embedding_dedup import near_vectors
from chargeline.llm.spelling import spelling_variants, tally_words


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def test_spelling_variants(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(5, 7))): rng.randint(3, 60) for _ in range(150)} | {"x" * 5000: 9, "x" * 4999: 3, "once": 50, "rarely": 2}
    text = " ".join(w.upper().replace("É", "é") + "," for w, n in words.items() for _ in range(n))
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (None, "ÿ 99", 0)], "doc_id long, text string, n int")
    assert sum(r.n for r in tally_words(docs).collect()) == sum(words.values()) + 1
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if kept[v] >= 2 * kept[w]}
    expected = set()
    for w in kept:
        root = w
        while root in form:
            root = form[root]
        expected.add((w, form.get(w), root, kept[w], len(near[w]), kept.get(form.get(w))))
    assert len(form) > 20
    assert {tuple(r) for r in spelling_variants(tally_words(docs)).collect()} == expected
    assert spelling_variants(tally_words(docs.limit(0))).count() == 0


@pytest.mark.parametrize("shard", [1_000_000, 40])
def test_benchmark_passages(spark, monkeypatch, shard):
    rng = random.Random(4)
    some = lambda k: " ".join(rng.choices(["a", "b", "C", "é1", "d"], k=k))
    items = [(1, some(12)), (2, some(30)), (3, "a b"), (4, None), (5, "?!"), (6, some(10)), (None, some(11)), (1, some(12))]
    docs = [(i, some(rng.randint(0, 60)) + rng.choice(["", ". ", f" x {items[1][1].lower()}; y"])) for i in range(60)]
    docs += [(60, None), (61, " \n"), (61, items[0][1]), (None, f"{items[5][1]} {items[0][1]} " * 30)]
    words = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 4) if w else 0):
            windows[tuple(w[at : at + 5])].add(item)
    expected = Counter()
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for at in range(len(w)):
            for size in (2, 5):
                if at + size <= len(w) and tuple(w[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(w[at : at + size])]
        expected[i, len(w), len(hit), tuple(sorted(found, key=str))] += 1
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (10**6, 60):
        monkeypatch.setattr(contamination, "PHRASE_CHARS", at_once)
        got = find_passages(rows, bench, window=5, shard_words=shard).collect()
        assert Counter((r.doc_id, r.n_words, sum(s.words for s in r.spans), tuple(r["items"])) for r in got) == expected
    clean = {r.doc_id: r.text for r in remove_passages(rows, bench, window=5).where("doc_id < 61").collect()}
    text = dict(docs[:60])
    assert clean[60] is None
    assert all(clean[r.doc_id] == "".join(c for k, c in enumerate(text[r.doc_id]) if not any(s.start <= k < s.end for s in r.spans)) for r in got if (r.doc_id or 99) < 60)
    assert find_passages(rows.limit(0), bench).count() == 0
    assert all(not r.spans for r in find_passages(rows, bench.limit(0)).collect())


def test_conversation_openings(spark):
    rng = random.Random(5)
    say = lambda: (rng.choice(["user", None]), rng.choice(["hi there", "", None, "a b  c", "no"]))
    talks = {i: [say() for _ in range(rng.randint(0, 5))] for i in range(300)} | {i: [("user", "hello")] * 3 for i in range(300, 500)} | {500: [("user", f"{k} x") for k in range(300)]}
    rows = [(i, t or None, *x, 1) for i, talk in talks.items() for t, x in enumerate(talk)] + [(None, 1, "user", "x", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
    members = defaultdict(list)
    talks = {i: tuple((r or "", t or "") for r, t in talk) for i, talk in talks.items()}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(i)
    follow = defaultdict(list)
    for path in members:
        if path:
            follow[path[:-1]].append(path)
    expected, below = set(), {}
    for path in sorted(members, key=len, reverse=True):
        children = [below[p] for p in follow[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        below[path] = (sum(c[0] for c in children) or 1, saved + sum(c[1] for c in children))
        ends = ",".join(str(i) for i in members[path] if len(talks[i]) == len(path))
        expected.add((members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(children), *below[path], hashlib.sha256(ends.encode()).hexdigest()))
    got = shared_prefixes(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long"))
    assert {tuple(r) for r in got.collect()} == expected
    assert shared_prefixes(turns.limit(0)).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.0]), (5, [0.0, 1.0]), (6, None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), 3: (1, 3, True), 4: (1, 3, False), 5: (0, 5, True), 6: (0, 6, True)}
