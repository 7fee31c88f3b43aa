"""The corpus pipeline, and stages that take documents out, on odd rows. All texts are made up for the tests."""

import random

import corpus_pipeline
from storelens.llm import decontamination, personal_data, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, other_id long, leaking_id long, its_id long, row string"


def some(pick, n):
    return " ".join(f"w{pick.randint(0, 10**9)}" for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 1, 1, "r") for i, t in rows], SCHEMA)


def test_one_of_each_goes_by_id_and_text(spark):
    pick = random.Random(1)
    a, b, c, d = (some(pick, 60) for _ in range(4))
    docs = documents(spark, [(1, a), (None, a), (None, b), (2, a), (2, c), (3, d), (3, d), (4, None), (5, None)])
    left = simhash.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(1, a), (0, b), (2, c), (3, d), (4, "")])


def test_clean_texts_stay_beside_leaks_of_the_same_id(spark):
    pick = random.Random(2)
    item, clean = some(pick, 40), some(pick, 50)
    docs = documents(spark, [(1, f"{clean} {item}"), (1, clean), (None, item), (None, clean), (None, None)])
    left = decontamination.without_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(1, clean), (0, clean), (0, "")])


def test_long_runs_of_zeros_in_addresses():
    zeros = "0" * 5000
    assert [(b - a, k) for a, b, k in personal_data.pattern_spans(f"{zeros}1.{zeros}.2.3 {zeros}.1.2.999")] == [(10006, "ip")]


def test_pipeline_on_odd_rows(spark, scratch_dir):
    pick = random.Random(3)
    texts = [some(pick, 60) for _ in range(6)]
    item = some(pick, 40)
    rows = [*enumerate(texts), (6, texts[0]), (None, texts[1] + " x"), (7, None), (8, ""), (9, f"{some(pick, 50)} {item}"), (2, texts[2])]
    documents(spark, rows).drop("other_id").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = corpus_pipeline.run(spark, scratch_dir).collect()
    assert all(r.decodes_to_text for r in left)
    # Of a near copy, only words around its edit can be left.
    assert all(len(r.text.split()) < 10 for r in left if r.doc_id is None)
    assert {r.doc_id: r.text for r in left if r.doc_id is not None} == dict(enumerate(texts))
