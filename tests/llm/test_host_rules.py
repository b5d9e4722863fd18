"""Rule measures against a direct count on small made-up texts, and host verdicts."""

import re

from fieldwork.llm import host_rules


def count(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines, repeated = [], 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.append(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_measures_of_odd_texts():
    for text in [None, "", "  \n\n", "a b c a b c a", "x x x x x", "é ü # | <b>\nline\nline\n line\r\nline", "a b c d a b c e b c d",
                 "one\x1ctwo\x85three \U0001f600", "the same line\n" * 30]:
        assert host_rules.measure(text) == count(text)


def test_host_verdicts(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "spam"
    rows = [(i, good if i % 50 else bad, "good", True) for i in range(300)]
    rows += [(1000 + i, good if i % 10 == 0 else bad, "bad", True) for i in range(200)]
    rows += [(2000, bad, "once", None), (2001, good, "once", None), (2002, good, None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean")
    got = {r.doc_id: r for r in host_rules.judge(docs).collect()}
    assert len(got) == len(rows)
    for i, text, host, _ in rows:
        failed = text != good
        assert got[i].base_failed == failed and got[i].kept == (not failed and host != "bad")
    assert got[2002].host_rate is None and 0 < got[2001].host_rate < 0.5
    assert host_rules.judge(docs.where("false")).count() == 0
