"""The stages on small made-up documents with a copy, personal data and a text without letters."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(3)
    make = lambda: " ".join("".join(rng.choices(["tion", "the", "ing", "er", "re"], k=3)) for _ in range(150))
    texts = [make() for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(40, texts[0], "en", "s1", len(texts[0])), (41, "123 456", "en", "s1", 7), (42, None, None, None, None),
             (43, make() + " mail someone@example.com now", None, "s2", 9)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), schema)
        seen[name] = docs.collect()
    assert {r.doc_id for r in seen["language"]} == {*range(30), 40, 43}
    assert {r.doc_id for r in seen["near_duplicates"]} == {*range(30), 43}
    masked = {r.doc_id: r for r in seen["personal_data"]}
    assert masked[43].text.endswith(" mail <email> now") and masked[43].n_chars == len(masked[43].text)
    assert all(masked[i].text == texts[i] for i in range(30))
    assert {r.doc_id for r in seen["mixing"]} <= {*range(30), 43}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in seen["mixing"]}
