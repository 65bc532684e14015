"""The corpus pipeline, stage by stage, on a corpus invented for the test."""

import random

import corpus_pipeline
from corpus_pipeline import STAGES


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(2, 8)))
    line = lambda: " ".join(word() for _ in range(12)) + "."
    good = {i: "\n".join(line() for _ in range(6)) for i in range(120)}
    junk = {i: f"{word()} " * 60 for i in range(200, 260)}
    passage = "\n".join(line() for _ in range(4))
    good[100] += "\n" + passage
    good[101] = good[101] + "\n" + passage + "\n" + line()
    texts = good | junk | {300: good[5], 301: None, 302: "", 303: good[7] + " " + word()}
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in texts if i < 300], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    kept, rows = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in STAGES:
        kept = stage(spark, kept, scratch)
        kept.write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        rows[name] = {r.doc_id: r for r in kept.collect()}
        assert name == "packing" or kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(good) <= set(rows["quality"]) and len(set(junk) & set(rows["quality"])) <= 2
    clean = rows["repeated_passages"]
    assert passage in clean[100].text and passage not in clean[101].text and clean[101].text.startswith(good[101][:50])
    assert clean[300].text == "" and all(r.n_chars == len(r.text) for r in clean.values() if r.text is not None)
    unique = rows["near_copies"]
    assert {i for i in good if i not in (100, 101)} <= set(unique) and len({300, 301, 302} & set(unique)) <= 1
    assert set(rows["packing"]) == set(unique)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(unique)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
