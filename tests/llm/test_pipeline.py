"""The corpus pipeline on a small corpus with one fault of each kind.  All texts are made up for the test."""

import numpy as np

import corpus_pipeline

SHARED = "All rights reserved by the makers of this page."


def made_up_tables(spark, root):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abdeiklmnorstu"), rng.integers(2, 8))) for _ in range(500)]

    def prose(n):
        return " ".join(rng.choice(words, n))

    texts = {i: prose(80) for i in range(60)}
    for i in range(0, 20):
        texts[i] += f" you {['worthless', 'stupid'][i % 2]} idiot"
    item = prose(40)
    texts[41] = texts[40].replace(" ", "  ") + " end"
    texts[42] = prose(30) + " " + item + " " + prose(30)
    for i in (43, 44, 45):
        texts[i] += "\n" + SHARED
    rows = [(i, text, "en", "web" if i % 3 else "book", len(text)) for i, text in texts.items()] + [(60, None, "en", "web", 0), (61, "", None, None, 0)]
    schema = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i < 20)) for i in range(60) if i not in (3, 4)]
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id LONG, text STRING").write.parquet(f"{root}/benchmark.parquet")


def test_each_stage_removes_its_own_fault_and_nothing_else(spark, scratch):
    made_up_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, before = docs.columns, set(range(62))
    gone = {"toxicity": set(range(20)), "line_dedup": set(), "near_duplicates": {41}, "decontamination": {42}}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{scratch}/stage-{number}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        rows = docs.collect()
        if name == "mixing":
            assert {row.doc_id for row in rows} <= before and rows
            continue
        assert docs.columns == columns and len(rows) == len({row.doc_id for row in rows})
        assert before - {row.doc_id for row in rows} == gone[name], name
        before -= gone[name]
        if name == "line_dedup":
            assert [row.doc_id for row in rows if SHARED in (row.text or "")] == [45]
            assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
