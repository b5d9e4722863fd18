"""The audit against running every order of the filters one document at a time."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from fieldwork.llm import filter_audit
from fieldwork.llm.workspace import Workspace


def one_by_one(rows, labels):
    good, toxic = {i for i, q, _ in labels if i and q == 1}, {i for i, _, t in labels if i and t == 1}
    fails = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        f = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        f += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        f += "E" * any(j is not None and i is not None and j < i and (t or "") == text for j, t, _ in rows)
        fails.append((part or "", f, i in good, i in toxic))
    out = {}
    for part in {p for p, *_ in fails}:
        ours, shapley = [r for r in fails if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = ours
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                failing = [r for r in ours if f in r[1]]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(r[1] == f for r in failing),
                                          sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return {(*k, *v) for k, v in out.items()}


def test_equals_running_every_order(spark):
    rng = random.Random(5)
    make = lambda n, words: " ".join(rng.choices([f"w{i}" for i in range(words)], k=n))
    texts = [make(n, w) + end for n in (10, 250) for w in (30, 5000) for end in ("", " A#", " " + "B" * 60)]
    texts += [None, "", " \n", "\x1c" * 3, "same", "É" * 300]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", "", None])) for i in range(240)]
    rows += [(500 + i, "hot", "a") for i in range(150)] + [(None, "same", "a"), (None, "same", None), (7, *rows[7][1:]), (8, "hot", "b")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(2, 600, 2)] + [(None, 1, 1)]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, source string, failed boolean").repartition(5)
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = [tuple(r) for r in got.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost", "shapley").collect()]
    assert len(got) == 3 * 600 and set(got) == one_by_one(rows, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs.where("false"), labels).count() == 0
    assert filter_audit.audit(docs, labels).count() == 600


def test_prepass_clears_most_unique_texts_and_no_repeat(spark):
    ids = spark.range(40000).withColumn("digest", F.unhex(F.sha2(F.expr("string(if(id % 100 = 0, id % 1000, id))"), 256)))
    left = {r.id for r in filter_audit.possible_repeats(ids.repartition(7)).select("id").collect()}
    assert {i for i in range(40000) if i % 100 == 0} <= left and len(left) < 400 + 0.05 * 39600
    assert {r.id for r in filter_audit.repeats(ids, Workspace(spark, "test")).collect()} == {i for i in range(1000, 40000) if i % 100 == 0}


def test_long_text_is_measured_in_stretches():
    text = "word " * 900000 + "Last|"
    assert filter_audit.failures(text) == 0b1010
