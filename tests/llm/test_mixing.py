"""Small made-up sources against a plain Python mix."""

import random
from collections import defaultdict

from fieldwork.llm import mixing


def level_targets(sizes, weights=(5, 2, 1), epochs=3):
    """Share the total by weight, fix what exceeds its cap, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > epochs * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: epochs * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["word"] * rng.randint(0, 60)), rng.choice(["b", "hot", "hot", "hot", None, "a", "ü"]), "x")
            for i in range(1500)]
    rows += [(None, None, "empty", "x"), (1500, "one", "tiny", None), (1501, "w " * 4000, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    out = mixing.mix(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies", "taken").collect()
    assert len(out) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in out:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
    want = level_targets(sizes)
    for r in out:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= longest[s] / 2 + 1e-6
    again = mixing.mix(docs.repartition(7)).select("doc.doc_id", "copies").collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in out}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in out)


def test_better_documents_go_first(spark):
    docs = spark.createDataFrame([(i, ("good words here " if i % 2 else "12 34 5678 ") * 5, "a" if i < 900 else "b")
                                  for i in range(1000)], "doc_id long, text string, source string")
    out = mixing.mix(docs, weights=(1, 1)).where("doc.source = 'a'").collect()
    share = [sum(r.copies for r in out if r.doc.doc_id % 2 == odd) for odd in (0, 1)]
    assert share[1] > 1.5 * share[0] > 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).count() == 0 and mixing.mixed_documents(docs).count() == 0
