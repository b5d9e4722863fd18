"""An exact round trip of small made-up texts: every id in one piece, every sequence gapless."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fieldwork.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def whole_ids(text):
    tokenizer = Tokenizer.from_file(f"{FILE}.json")
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_both_files_give_the_same_ids():
    texts = ["", " ", "a b", "a  b", "a \n b\n c", " lead and trail ", "tab\t x", "it's 12 34,5 é  x   y", "x" * 5000,
             "\U0001f600 \U0001f601", "don 't 'll 've", "a\r\nb c", "l  m  n"]
    for text in texts:
        assert packing.encode(FILE, text).tolist() + [0] == whole_ids(text), repr(text)


def test_round_trip(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["the", "river", "stone", "xyz", "falls\n"], k=rng.choice([0, 3, 200, 900, 3000]))), "s")
            for i in range(120)] + [(None, None, None), (500, "same text", "s"), (500, "same text", "s"), (501, "y " * 20_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    out = packing.pack(docs, FILE).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in out:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    texts = {r[0]: r[1] for r in rows}
    for doc_id, pieces in by_doc.items():
        ids = whole_ids(texts[doc_id])
        covered = np.zeros(len(ids), int)
        for r in pieces:
            assert r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], dtype="<u4").tobytes())
            covered[r.start:r.start + r.length] += 1
        assert set(covered) == {2 if doc_id == 500 else 1}
    assert set(by_doc) == set(texts)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 1024 and at & (at - 1) == 0
    assert packing.pack(docs.where("false"), FILE).count() == 0


def test_neighbours_share_words():
    docs = [np.array(x, dtype="<u4") for x in ([1, 2, 3, 9], [4, 5, 6, 9], [1, 2, 7, 9], [4, 5, 8, 9])]
    shard = packing.Shard(docs)
    shard.unused[0] = False
    assert next(shard.neighbours(0)) == 2
    shard.unused[1] = False
    assert next(shard.neighbours(1)) == 3


def test_neighbours_meet_in_a_large_corpus(spark):
    """Made-up words: four documents on each of 1,500 topics, scattered over the table."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("bcdfgklmnprstvz", k=2)) + rng.choice("aeiou")
    topics = [[word() for _ in range(8)] for _ in range(1500)]
    rows = [(i, " ".join(rng.choices(topics[i % 1500], k=12) + ["the", "of", "and"])) for i in range(6000)] + [(i, None) for i in range(6000, 6100)]
    out = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), FILE, window=128).collect()
    tokens, sequences = defaultdict(int), defaultdict(set)
    for r in out:
        tokens[r.doc_id] += r.length
        sequences[r.sequence_id].add(r.doc_id)
    assert all(tokens[i] == len(packing.encode(FILE, text)) + 1 for i, text in rows)
    met = {i for docs in sequences.values() for i in docs if i < 6000 and any(j != i and j < 6000 and (i - j) % 1500 == 0 for j in docs)}
    # A window holds about three of a topic's four documents, so up to a quarter may stay alone.
    assert len(met) > 0.6 * 6000


def test_all_terms_and_all_neighbours_count():
    docs = [np.arange(1, 41, dtype="<u4")] + [np.array([i % 40 + 1], dtype="<u4") for i in range(200)]
    assert set(packing.Shard(docs).neighbours(0)) >= set(range(1, 201))


def test_rest_of_a_cut_neighbour_gets_neighbours():
    docs = [[1, 2, 3, 4, 5, 6], [50, 51, 52, 53, 54, 55], [1, 2, 3, 20, 21, 22], [20, 21, 22, 23, 24, 25]]
    packer = packing._Packer(8, 0)
    packing.pack_shard([np.array(x, dtype="<u4") for x in docs], list("abcd"), packer)
    assert [(key, sequence) for key, _, _, sequence, _ in packer.done][:4] == [(0, 0), (2, 0), (2, 1), (3, 1)]


def test_repeat_of_the_seed_is_no_neighbour():
    docs = [[1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 8, 9], [1, 2, 6, 7]]
    packer = packing._Packer(8, 0)
    packing.pack_shard([np.array(x, dtype="<u4") for x in docs], ["a", "a", "b", "c"], packer)
    packer.close()
    assert {0, 1} not in [{key for key, _, _, s, _ in packer.done if s == sequence} for sequence in (0, 1)]


def test_best_neighbours_lie_in_the_same_shard():
    """Made-up texts on 1,000 topics: the documents' order against a BM25 search of all of them."""
    rng = np.random.default_rng(2)
    topics = rng.integers(2000, 50000, (1000, 30))
    docs = [np.r_[rng.choice(topics[i % 1000], 25), rng.integers(0, 2000, 60)].astype("<u4") for i in range(6000)]
    order = sorted(range(6000), key=lambda i: (*packing.drawn_terms(docs[i]), i))
    shard_of = np.empty(6000, int)
    shard_of[order] = np.arange(6000) // 500
    index = packing.Shard(docs)
    together = []
    for i in range(0, 6000, 20):
        index.unused[i] = False
        together.append(shard_of[i] == shard_of[next(index.neighbours(i))])
        index.unused[i] = True
    assert np.mean(together) > 0.4  # one in twelve by chance
