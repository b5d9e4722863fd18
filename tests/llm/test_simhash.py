"""Small made-up texts and fingerprints against a brute-force comparison."""

import random

import xxhash
from pyspark.sql import functions as F

from fieldwork.llm import simhash


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_odd_texts():
    for text in [None, "", " \n\t", "One", "one two", "a b c", "É Ü x\x0bY z z z", "w " * 5000 + "end"]:
        assert simhash.fingerprint(text) % (1 << 64) == brute_fingerprint(text)


def test_links_equal_brute_force(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(40)] + [0]
    values = set(seeds)
    for s in seeds:
        for _ in range(12):
            for _ in range(rng.randint(1, 3)):
                s ^= 1 << rng.randrange(64)
            values.add(s)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {(r.a, r.b) for r in simhash.pigeonring_links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 2}
    assert got == want and len(want) > 100


def test_groups_and_filter(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base, "x"), (3, base, "x"), (7, base + " w400", "y"), (9, None, "z"), (8, "", "z"),
            (None, "alone among the others here", "q"), (11, "quite different words in this one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    prints = {r[0]: brute_fingerprint(r[1]) for r in rows}
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] and len(r.fingerprint) == 16 for r in got)
    assert by[5].component_id == by[3].component_id == 3 and by[9].component_id == by[8].component_id == 8
    assert by[None].component_id is None and by[11].component_id == 11
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    near = bin(prints[5] ^ prints[7]).count("1") <= 2
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted([0, 3, 8, 11] + ([] if near else [7]))
    assert simhash.simhash_groups(docs.where(F.lit(False))).count() == 0
    assert simhash.one_per_group(docs.where(F.lit(False))).count() == 0
