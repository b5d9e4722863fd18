"""Removal against a direct search on small made-up texts, cut into many small batches."""

import random

from fieldwork.llm import repeats


def brute(docs, length):
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = [True] * length
            seen.add(string)
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_equals_direct_search(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 3000)
    monkeypatch.setattr(repeats, "SHARD_SUFFIXES", 200)
    rng = random.Random(12)
    make = lambda n: "".join(rng.choices("abcdeé ", k=n))
    passages, near = [make(rng.randint(60, 400)) for _ in range(6)], make(900)
    docs = {}
    for i in range(150):
        parts = [make(rng.randint(0, 150)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randint(0, 5))]
        docs[i] = "".join(parts)
        if i % 7 == 0:
            at = rng.randrange(900)
            docs[i] = near[:at] + "#" + near[at:]
    docs |= {200: "ab" * 700, 201: "x" * 99, 202: "x" * 100, 203: "x" * 350, 204: None, 205: "", 206: docs[0], 207: near}
    df = spark.createDataFrame([(i, t, "s") for i, t in docs.items()], "doc_id long, text string, kept string").repartition(5)
    got = repeats.without_repeats(df, length=100).collect()
    want = brute(docs, 100)
    assert len(got) == len(docs)
    for r in got:
        assert bytes(r.kept) == want[r.doc_id], r.doc_id
        assert r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_odd_tables(spark):
    text = "one long enough passage " * 2 + "that has more than a hundred bytes in all and comes again in other rows, three times"
    df = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in repeats.without_repeats(df).collect()) == [(0, len(text)), (1, 0), (1, 0)]
    assert repeats.without_repeats(df.where("false")).count() == 0


def test_levels_grow_geometrically():
    import numpy as np
    levels, rng = repeats.Levels(), np.random.default_rng(1)
    everything = np.unique(rng.integers(0, 1 << 60, 6400, dtype=np.uint64))
    for part in np.array_split(rng.permutation(everything), 64):
        part = np.sort(part)
        assert not levels.scan(part).any()
        levels.add(part)
        assert levels.scan(part).all() and len(levels.arrays) <= 8
