"""Near-duplicate operators against brute force, on texts and vectors invented for the tests."""

import contextlib
import os
import random
import threading
from pathlib import Path

import numpy as np
import pytest
import xxhash

from chargeline.llm import embedding_dedup
from chargeline.llm.components import connected_components
from chargeline.llm.embedding_dedup import near_vectors
from chargeline.llm.line_dedup import remove_repeated_passages
from chargeline.llm.minhash import BLOCK_BYTES, _shingles, add_fingerprint, add_likeness, find_near_copies, shingle_hashes
from chargeline.llm.simhash import fingerprint, keep_one_each, near_duplicates, trie_links


def smallest(nodes, links):
    """Smallest reachable node of every node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def texts(seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=80)) for _ in range(12)]
    out = [None, "", " \n", "One", "one", "Two words", *base, *base[:4]]
    for text in base:
        parts = text.split()
        parts[rng.randrange(80)] = "edited"
        out.append(" ".join(parts))
    return list(enumerate(out))


def test_components(spark):
    links = [*((i, i + 1) for i in range(60)), (100, 200), (200, 150), (7, 7), (None, 3), (100, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 150: 100, 200: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_trie_links_are_all_pairs_in_a_cell():
    rng = random.Random(2)
    prints = sorted({(rng.getrandbits(6) << 58) ^ sum(1 << rng.randrange(64) for _ in range(2)) for _ in range(300)})
    cells = np.arange(len(prints)) * 2 // len(prints)
    a, b = trie_links(cells, np.array(prints, np.uint64), 2)
    want = {(i, j) for i in range(len(prints)) for j in range(i) if cells[i] == cells[j] and (prints[i] ^ prints[j]).bit_count() <= 2}
    assert {(max(x), min(x)) for x in zip(a.tolist(), b.tolist())} == want and len(a) == len(want)


def test_simhash_groups(spark):
    docs = texts()
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d")]
    assert fingerprint("A b\tC  d") == sum(1 << i for i in range(64) if all(h >> i & 1 for h in hashes))
    prints = {i: fingerprint(t) for i, t in docs}
    assert prints[0] == prints[1] == prints[2] == 0 and prints[3] == prints[4]
    root = smallest(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    frame = spark.createDataFrame([*docs, (None, "One"), (5, "Two words")], "doc_id long, text string")
    got = near_duplicates(frame).collect()
    assert len(got) == len(docs) + 2
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == root
    kept = keep_one_each(frame).collect()
    assert {r.doc_id for r in kept} == {*root.values(), None}


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(240, 6))
    x[50:90] = x[0] + rng.normal(size=(40, 6)) * 0.02
    x[90:150] = x[1] + rng.normal(size=(60, 6)) * 0.4
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = smallest(range(240), np.argwhere(near).tolist())
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 1, 1, 1, 1]), (903, [float("nan")] * 6), (904, [1.0]), (None, x[0].tolist())]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    frame = spark.createDataFrame([*rows, rows[5]], "vec_id long, embedding array<float>").unionByName(
        spark.createDataFrame([(i, v and [None if c is None else float(c) for c in v]) for i, v in odd], "vec_id long, embedding array<float>"))
    got = {r.vec_id: r for r in near_vectors(frame).collect()}
    assert len(got) == 246
    for i in range(240):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)


def repeated(docs, size=3):
    """Texts of short lines without later copies of windows of lines, one document after the other."""
    seen, out = set(), {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        shown = [k for k, line in enumerate(lines) if line.strip(" \t\r")]
        covered = set()
        width = min(size, len(shown))  # a text of fewer lines is one window
        for at in range(len(shown) - width + 1 if shown else 0):
            window = tuple(lines[k].rstrip(" \t\r") for k in shown[at : at + width])
            covered |= set(range(at, at + width)) if window in seen else set()
            seen.add(window)
        gone = set(range(shown[0])) if 0 in covered else set()
        for c in covered:
            gone |= set(range(shown[c], shown[c + 1] if c + 1 < len(shown) else len(lines)))
        out[doc_id] = "\n".join(line for k, line in enumerate(lines) if k not in gone) if covered else text
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    rng = random.Random(seed)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c ", "d", "", "  "]) for _ in range(rng.randint(0, 14)))) for i in range(80)]
    docs += [(900, None), (901, "x")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, digest int").repartition(3)
    clean = remove_repeated_passages(frame)
    assert clean.columns == frame.columns
    assert {r.doc_id: r.text for r in clean.collect()} == repeated(docs)
    assert remove_repeated_passages(frame.limit(0)).count() == 0


def test_repeated_passages_of_few_lines(spark):
    sentence = lambda name, n: " ".join(f"{name}{i:03}" for i in range(n)) + "."
    a, b, c, d = (sentence(x, 30) for x in "abcd")
    whole = " ".join(f"w{i}" for i in range(60))
    docs = {
        1: f"{a} {b}", 2: f"{a} {b}",  # a copy in one line
        3: f"{c} {a} {b} {d}",  # two sentences inside another line
        4: f"first\n{a}\n{b}\nlast",  # the same in two lines
        5: whole, 6: f"before\n{whole}\nafter",  # a line without sentences
        7: f"{a}\nelse", 8: "short", 9: "short\n", 10: f"{d} {a} own.",  # 30 words are no passage, unless they are all
    }
    clean = remove_repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3))
    want = docs | {2: "", 3: f"{c} {d}", 4: "first\nlast", 6: "before\nafter", 9: ""}
    assert {r.doc_id: r.text for r in clean.collect()} == want


def test_minhash(spark):
    docs = texts(4)
    shingles = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t in docs}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.query_id, r.doc_id): r.similarity for r in find_near_copies(frame.where("doc_id % 2 = 0"), frame).collect()}
    want = {(a, b): s for a in shingles for b in shingles if a % 2 == 0 and a != b and (s := alike(shingles[a], shingles[b])) >= 0.8}
    assert found == pytest.approx(want)
    both = add_fingerprint(add_fingerprint(frame, "text", "p"), "text", "q")
    assert all(r.p == r.q and r.same == 1 for r in add_likeness(both, {"same": ("p", "q")}).collect())


@pytest.mark.parametrize("before", [0, 2, 4, 9])
def test_shingles_around_very_long_words(before):
    rng = random.Random(before)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    blob = "x" * (BLOCK_BYTES + 10)
    for words in ([*some(before), blob, *some(300_000)], [*some(before), blob, *some(2), blob, "end"], [*some(before), blob]):
        text = " ".join(words)
        assert set(np.concatenate(list(_shingles(text))).tolist()) == set(shingle_hashes(text.encode()).tolist())


def test_disk_use_does_not_grow_with_the_cells_that_vectors_are_near(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 50)
    rows = np.random.default_rng(3).normal(size=(4000, 64)).astype(np.float32)
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    folders = [f.getPath() for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def used():  # shuffle files go as soon as they are not needed
        return sum(os.path.getsize(f) for folder in folders for f in Path(folder).glob("*/shuffle_*.data") if os.path.exists(f))

    sizes, over = [used()], threading.Event()

    def watch():
        while not over.wait(0.02):
            with contextlib.suppress(OSError):
                sizes.append(used())

    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        assert near_vectors(vectors).where("kept").count() == 4000
    finally:
        over.set()
        watcher.join()
    assert max(sizes) - sizes[0] < 5 * rows.nbytes
