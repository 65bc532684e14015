"""The quality network and web archives, on texts and pages invented for the tests."""

import base64
import hashlib
import io
import random
import zipfile

import numpy as np

from chargeline.llm import quality
from chargeline.llm.quality import ByteNetwork, fit_quality, held_out, keep_good, score_quality
from chargeline.llm.web_archive import member_start, read_web_archives, write_web_archives, zip_members


def test_pooling_covers_whole_texts(monkeypatch):
    rng = np.random.default_rng(0)
    net = ByteNetwork(rng.normal(size=(8, 256, 16)), rng.normal(size=(8, 16)), rng.normal(size=16), 0.1)
    texts = [rng.integers(0, 256, n, dtype=np.uint8).tobytes() for n in (0, 1, 7, 8, 9, 999, 5000)]
    texts += [b"spam spam spab " * 40, b"one " + b"x" * 700 + b" " + b"x" * 650 + b" two two"]
    whole = net.strongest(texts)
    for text, answers in zip(texts, whole, strict=True):
        padded = text.ljust(8 + -(-max(0, len(text) - 8) // 2) * 2, b"\0")
        repeats, before, word = [], b"", b""
        for byte in padded:  # one by one: is it the same byte as in the word before?
            repeats.append(len(word) < len(before) and before[len(word)] == byte)
            word += bytes([byte])
            if byte in b" \n":
                before, word = word, b""
        windows = range(0, len(padded) - 7, 2)
        brute = max(sum(net.filters[j, padded[i + j], 3] + net.repeats[j, 3] * repeats[i + j] for j in range(8)) for i in windows)
        assert np.isclose(answers[3], brute, atol=1e-4)
    monkeypatch.setattr(quality, "CHUNK_BYTES", 100)
    assert np.allclose(net.strongest(texts), whole)


def test_quality_is_learned_from_text(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(2, 7)))
    good = lambda: " ".join(word() for _ in range(rng.randint(20, 60))) + "."
    junk = lambda: rng.choice([lambda: "### ".join(word() for _ in range(30)), lambda: f"{word()} " * 40])()
    rows = [(i, (junk if i % 4 == 0 else good)(), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame([*((i, t, 1.0) for i, t, _ in rows), (None, None, 0.5), (1000, "", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*((i, q) for i, _, q in rows), (None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    net = fit_quality(docs, labels)
    unseen = {r.doc_id for r in docs.where(held_out()).collect()}
    scores = {r.doc_id: r.score for r in score_quality(docs, net).collect()}
    right = [(scores[i] >= 0.3) == bool(q) for i, _, q in rows if i in unseen]
    assert len(right) > 50 and sum(right) / len(right) > 0.95
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values()) and scores[None] == scores[1000]
    kept = keep_good(docs, net)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).select("score").distinct().count() == 1


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a.example/x y", "same"), (1, None, "same"), (2, "http://b.example/ü\r\n", "own é"), (7, "u", None), (5, "u", ""), (None, "u", "same")]
    archives = write_web_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), scratch + "/a")
    got = {r.record_id: r for r in read_web_archives(archives).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        r = next(r for k, r in got.items() if k == f"urn:page:{page_id}" or page_id is None and k.startswith("urn:uuid"))
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        first = {"same": 1, "": 5, None: 5}.get(html, page_id)
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", f"urn:page:{first}"))
        assert r.payload == (data if first == page_id else None)


def test_copies_of_page_zero_revisit_it(spark, scratch):
    pages = spark.createDataFrame([(0, "u", "same"), (4, "v", "same"), (None, "w", "same")], "page_id long, url string, html string")
    got = {r.url: (r.record_type, r.refers_to, r.payload) for r in read_web_archives(write_web_archives(pages, scratch + "/a")).collect()}
    assert got == {"u": ("response", None, b"same"), "v": ("revisit", "urn:page:0", None), "w": ("revisit", "urn:page:0", None)}


def test_zip64_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(70_000):  # more members than the plain directory can count
            package.writestr(str(i), b"")
        with package.open("last", "w", force_zip64=True) as member:
            member.write(b"payload")
        package.comment = b"a comment"
    members = zip_members(out, len(out.getvalue()))
    assert len(members) == 70_001 and members[-1].name == "last" and members[-1].size == 7
    at = member_start(out, members[-1])
    assert out.getvalue()[at : at + 7] == b"payload"


def test_archives_on_a_cluster_with_the_default_warehouse(spark, small, monkeypatch, tmp_path):
    from chargeline.llm.web_archive import archived_pages
    from clusters import assert_runs_on_cluster

    assert_runs_on_cluster(spark, monkeypatch, tmp_path, archived_pages, small)
