"""Made-up words in two invented languages; segmentations against a full enumeration."""

import math
import os
import random

import pytest

import numpy as np

from fieldwork.llm import langid


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "bab"]
    model = langid.PieceModel(pieces, [("x", i, i + 1) for i in range(7)] + [("y", i, 9 - i) for i in range(7)])

    def total(word, lang):
        if not word:
            return 1.0
        cuts = [(p, model.prob[i, lang]) for i, p in enumerate(pieces) if word.startswith(p)]
        if not any(len(p) == 1 for p, _ in cuts):
            cuts.append((word[0], langid.FOREIGN))
        return sum(p * total(word[len(piece):], lang) for piece, p in cuts)

    words = ["ababab", "b", "acb", "bbabaab"]
    got = model.word_scores(words)
    for i, word in enumerate(words):
        for lang in range(2):
            assert math.isclose(got[i, lang], math.log(total("▁" + word, lang)), rel_tol=1e-9)


def test_held_out_accuracy_and_odd_texts(spark, model_file):
    rng = random.Random(5)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 40)))
    rows = [(i, make(["tion", "the", "ing", "er"]) if i % 2 else make(["ung", "sch", "ein", "ü"]), "en" if i % 2 else "de", "s")
            for i in range(300)]
    odd = [(900, None, "en", "s"), (901, "", "de", "s"), (902, "12 34 ²Ⅷ _!", None, "s"), (None, "schein " * 9000, None, None),
           (903, "x" * 100_000, "en", "s"), (903, "x" * 100_000, "en", "s")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = langid.train(docs.where("doc_id % 3 = 0 and doc_id < 900"), model_file)
    assert model.langs == ["de", "en"]
    out = langid.predict(docs, model)
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = out.collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3]
    assert sum(r.lang == r.lang_pred for r in tested) > 0.98 * len(tested)
    assert {r.lang_pred for r in got if r.doc_id in (900, 901, 902)} == {"und"}
    assert [r.lang_pred for r in got if r.doc_id is None] == ["de"]
    empty = langid.train(docs.where("false"), model_file)
    assert {r.lang_pred for r in langid.predict(docs, empty).collect()} == {"und"}


def test_unseen_letters_after_a_very_large_corpus():
    model = langid.PieceModel(["▁", "a", "b", "z"], [("x", 1, 5 * 10 ** 10), ("y", 2, 5 * 10 ** 10)])
    scores = model.text_scores([["z" * langid.PART, "a"]], {}, [])
    assert np.isfinite(scores).all() and scores[0].argmax() == 0
