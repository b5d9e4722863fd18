"""Counts and base scores against plain Python, and held-out texts, on small made-up documents."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fieldwork.llm import lm_scores


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) + [""]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "CHUNK_TOKENS", 3000)
    monkeypatch.setattr(lm_scores, "SHARD_GRAMS", 5000)
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(60)]

    def chain(n):
        out = [rng.choice(vocabulary)]
        while len(out) < n:
            out.append(vocabulary[(int(out[-1][1:]) * 7 + rng.choice([1, 1, 1, 2, 5])) % 60])
        return " ".join(out)

    rows = [(i, chain(rng.randint(1, 120)), "s") for i in range(500)]
    shuffled = chain(100).split()
    rng.shuffle(shuffled)
    rows += [(1000, None, None), (1001, "", "s"), (1002, "NEVER seen É", "s"), (None, "w1 w8", "s"), (3, rows[3][1], "s"),
             (1003, " ".join(shuffled), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    learned = lambda i: i is not None and i < 1000 and i % 5 != 0
    counts = Counter(w for i, t, _ in rows if learned(i) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    got = lm_scores.score(docs, (F.col("doc_id") < 1000) & (F.col("doc_id") % 5 != 0)).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        tokens = words(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9) and r.score < 0
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 5 == 0 and r.n_tokens > 20]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    mixed = next(r for r in got if r.doc_id == 1003)
    assert mixed.score / mixed.n_tokens < min(r.score / r.n_tokens for r in held_out)
    assert lm_scores.score(docs.where("false"), F.lit(True)).count() == 0
    nothing = lm_scores.score(docs, F.lit(False)).collect()
    assert all(r.n_known == r.train_tokens == 0 and r.base_score == 0 and math.isfinite(r.score) for r in nothing)


def test_probabilities_add_up(spark):
    docs = spark.createDataFrame([(i, "a b a c b a"[: 1 + 2 * (i % 6)]) for i in range(60)], "doc_id long, text string")
    probe = docs.union(spark.createDataFrame([(100 + i, w) for i, w in enumerate(["a", "b", "c", None, "zz"])], docs.schema))
    got = {r.doc_id: 10 ** r.score for r in lm_scores.score(probe, F.col("doc_id") < 100).collect() if r.doc_id >= 100}
    assert sum(got.values()) < 1
