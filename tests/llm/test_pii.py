"""Patterns against plain regular expressions, and what the model adds. All data is made up."""

import hashlib
import random
import re
import time

import pytest

from fieldwork.llm import pii


def reference(text):
    text = text or ""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    tests = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and pii.luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, ok in tests for m in re.finditer(p, text) if ok(m.group())]


TEXTS = [None, "", "no data here", "a@b@c.de x.y+z@mail.example.com. @x.de", "1.2.3.4.5.6.7.8 and 300.1.1.1 or 010.0.0.255",
         "4111 1111 1111 1111 and 4111-1111-1111-1111x 4111111111111112", "+1 (389) 555-5010 tel +49.30.1234567-8 +12",
         "é 4111111111111111 ü@example.com", "1@2.3 +1+2+3 0.0.0.0@a.b", "9" * 3000, "a" * 3000 + "@x.yz"]


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("ab@.+-( )0123459 ", k=60)) for _ in range(3000)]
    for text in texts:
        assert pii.pattern_spans(text or "") == reference(text), text


def card(rng):
    start = "4" + "".join(rng.choices("0123456789", k=14))
    return next(start + d for d in "0123456789" if pii.luhn(start + d))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    values = [lambda: card(rng), lambda: "+1 (389) 555-" + str(rng.randint(1000, 9999)), lambda: f"10.{rng.randint(0, 255)}.3.77",
              lambda: f"{word()}.12@mail.example.com", lambda: 'token = "' + "%040x" % rng.getrandbits(160) + '"',
              lambda: str(rng.randint(1, 10 ** 7)), lambda: str(rng.randint(1, 10 ** 3))]
    return [(i, f"{word()} {word()} {rng.choice(values)()} {word()}, {word()}", "x") for i in range(400)]


def test_model_adds_spans(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    weights = pii.train(docs)
    rng = random.Random(9)
    a, b = card(rng), card(rng)
    base, spans = pii.find_spans(f"pay {a} {b} now", weights)
    assert base == [] and spans == [("card", 4, 20), ("card", 21, 37)]
    secret = "%040x" % rng.getrandbits(160)
    assert pii.find_spans(f'my token = "{secret}"', weights)[1] == [("secret", 12, 52)]
    assert pii.find_spans("room 12 on 1999 and 5 1234567", weights)[1] == []


def test_detect_and_mask(spark, rows):
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    weights = pii.train(docs)
    for r in docs.select("text", pii.detect("text", weights).alias("d"), pii.mask("text", weights).alias("m")).collect():
        want = reference(r.text)
        said = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.d.base_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert [r.d.n_email, r.d.n_ip, r.d.n_card, r.d.n_phone] == [sum(k == x for k, _, _ in want) for x in pii.KINDS[:4]]
        assert set(filter(None, said.split(","))) <= set(r.d.spans.split(","))
        assert (r.m is None) == (r.text is None) and (r.m == r.text or r.d.spans)
    assert pii.train(docs.where("false")).shape == (5, pii.N_FEATURES)


def test_many_spans_in_one_text(rows, spark):
    weights = pii.train(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    start = time.monotonic()
    base, spans = pii.find_spans(" and ".join(f"user{i}@mail.example.com 4111 1111 1111 1111" for i in range(20_000)), weights)
    assert time.monotonic() - start < 60 and len(base) == 40_000
    added = sorted(set(spans) - set(base), key=lambda s: s[1])
    taken = sorted((a, b) for _, a, b in base + added)
    assert not added or all(x[1] <= y[0] for x, y in zip(taken, taken[1:]))
