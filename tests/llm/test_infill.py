"""Examples against a line-by-line version, and back to the text they came from."""

import hashlib
import random

import regex
from pyspark.sql import functions as F

from fieldwork.llm import infill


def by_lines(doc_id, text):
    text = text or ""
    lines = text.split("\n")
    lines = [line + "\n" for line in lines[:-1]] + ([lines[-1]] if lines[-1] else [])
    draw = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), "<S>" + s + "<P>" + p + "<M>" + m
    return len(lines), "psm", len(p), len(m), "<P>" + p + "<S>" + s + "<M>" + m


def test_equals_line_by_line_version(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "\n", "\r", "é", "\U0001f600", "<", "S>", "M", " "], k=rng.randrange(30))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n", "one line", "a <M> b\nc", "a\n" * 600000, "x" * 3000000 + "\ny", "\n" * 3000000]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, "a\nb\nc", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    made = infill.fill_in_middle(docs).withColumn("back", infill.restored("output", "form"))
    assert made.count() == len(rows)
    want = sorted(((i, *by_lines(i, t), t or "") for i, t, _ in rows), key=repr)
    assert sorted((tuple(r) for r in made.collect()), key=repr) == want
    assert infill.fill_in_middle(docs.where("false")).count() == 0


def test_rate_and_units(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three ").alias("text"))
    forms = {r.form: r["count"] for r in infill.fill_in_middle(docs, rate=30, suffix_first=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 480 < forms["psm"] < 720
    assert infill.unit_ends("one two  three", regex.compile(r"(\S+\s*)*")) == [4, 9, 14]
