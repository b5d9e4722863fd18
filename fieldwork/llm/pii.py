"""Personal data spans: exact patterns, and a semi-Markov model for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. The model is a semi-Markov conditional random field over words that
hold a digit or an at sign: it scores whole spans of up to :data:`MAX_WORDS`
words, and dynamic programming picks boundaries and kinds together. It adds
spans that overlap no pattern's, such as two card numbers side by side, and
access tokens.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
MAX_WORDS = 6

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A match never starts inside a run of digits, so the look-behind only saves time on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARK = re.compile(r"[0-9@]")
_SEED = re.compile(r"(?:token|key|secret|password|passwd)\w*\s*[=:]\s*[\"']?([A-Za-z0-9_/+-]{16,})", re.I)
_SECRET_WORD = re.compile(r"(?:token|key|secret|passw)\w*\W*$", re.I)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and start; matches that fail a test are dropped."""
    found = list(_emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m.group().split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m.group())) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or at sign, as (start, end) without outer punctuation."""
    run: list[tuple[int, int]] = []
    if _MARK.search(text):
        for m in _WORD.finditer(text):
            start, end = m.span()
            if not _MARK.search(text, start, end):
                if run:
                    yield run
                    run = []
                continue
            while not (text[start].isalnum() or text[start] in "+(@"):
                start += 1
            while not (text[end - 1].isalnum() or text[end - 1] == "@"):
                end -= 1
            run.append((start, end))
    if run:
        yield run


def features(text: str, start: int, end: int) -> np.ndarray:
    """What the model sees of a whole span and of the words before it."""
    value, before = text[start:end], text[max(0, start - 24):start]
    digits = "".join(_DIGIT.findall(value))
    n, letters = len(digits), sum(map(str.isalpha, value))
    parts = value.split(".")
    numeric = letters == 0 and "@" not in value
    return np.array([
        1, numeric, numeric and 13 <= n <= 19, numeric and 13 <= n <= 19 and luhn(digits), numeric and n > 19,
        numeric and 9 <= n <= 12, numeric and n < 9, value[0] == "+", " " in value,
        numeric and len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
        "@" in value[1:-1] and "." in value.partition("@")[2],
        letters > 3 and n > 3 and len(value) >= 16 and value.isalnum(),
        bool(_SECRET_WORD.search(before)), before.rstrip("\"' ").endswith(("=", ":")),
    ], dtype=float)


N_FEATURES = 14


def _lattice(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, np.ndarray]]:
    return [(i, j, features(text, words[i][0], words[j - 1][1]))
            for j in range(1, len(words) + 1) for i in range(max(0, j - MAX_WORDS), j)]


def fit(samples: list[str], epochs: int = 8, rate: float = 0.3) -> np.ndarray:
    """Weights (kind x feature) that make the known spans of the samples most likely.

    Known are the patterns' spans and values assigned to words like ``token``.
    Runs of more digits than any card has are left out, as they may hide
    several numbers, and a region teaches by its first 40 words. Gradients come from a forward and a backward pass.
    """
    examples = []
    for text in samples:
        known = {(a, b): k for k, a, b in pattern_spans(text)} | {m.span(1): "secret" for m in _SEED.finditer(text)}
        for words in regions(text):
            lattice = _lattice(text, words[:40])
            if any(f[4] for _, _, f in lattice):
                continue
            gold = [(i, j, KINDS.index(known[words[i][0], words[j - 1][1]]), f) for i, j, f in lattice
                    if (words[i][0], words[j - 1][1]) in known]
            examples.append((min(len(words), 40), lattice, gold))
    weights, seen = np.zeros((len(KINDS), N_FEATURES)), np.full((len(KINDS), N_FEATURES), 1e-6)
    for _ in range(epochs):
        for n, lattice, gold in examples:
            scores = [np.exp(np.clip(weights @ f, -30, 30)) for _, _, f in lattice]
            ahead, back = np.zeros(n + 1), np.zeros(n + 1)
            ahead[0] = back[n] = 1.0
            ends = [[] for _ in range(n + 1)]
            for (i, j, _), s in zip(lattice, scores):
                ends[j].append((i, s.sum()))
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1] + sum(ahead[i] * s for i, s in ends[j])
            for j in range(n, 0, -1):
                back[j - 1] += back[j]
                for i, s in ends[j]:
                    back[i] += back[j] * s
            step = -1e-3 * weights
            for (i, j, f), s in zip(lattice, scores):
                step -= np.outer(s * ahead[i] * back[j] / ahead[n], f)
            for _, _, kind, f in gold:
                step[kind] += f
            seen += step * step
            weights += rate * step / np.sqrt(seen)
    return weights


def model_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The most likely segmentation of every region: non-overlapping spans with their kinds."""
    found = []
    for words in regions(text):
        best, came = [0.0], [None]
        for j in range(1, len(words) + 1):
            top, way = best[j - 1], None
            for i in range(max(0, j - MAX_WORDS), j):
                scores = weights @ features(text, words[i][0], words[j - 1][1])
                kind = int(scores.argmax())
                if best[i] + scores[kind] > top:
                    top, way = best[i] + scores[kind], (i, kind)
            best.append(top)
            came.append(way)
        j = len(words)
        while j:
            if came[j] is None:
                j -= 1
            else:
                i, kind = came[j]
                found.append((KINDS[kind], words[i][0], words[j - 1][1]))
                j = i
    return found


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans with those that the model adds, by kind and start."""
    text = text or ""
    base = pattern_spans(text)
    starts, ends = [], []
    for a, b in sorted((a, b) for _, a, b in base):
        starts.append(a)
        ends.append(max(b, ends[-1]) if ends else b)
    # Of the spans that start before an added one ends, the farthest end decides.
    before = lambda end: bisect.bisect_left(starts, end)
    added = [s for s in model_spans(text, weights) if not before(s[2]) or ends[before(s[2]) - 1] <= s[1]]
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def train(docs: DataFrame, text_col: str = "text", sample_rows: int = 1500, around: int = 60) -> np.ndarray:
    """Fit the model on passages of at most ``sample_rows`` documents, chosen by a hash of their text.

    A passage is the first digit or at sign with ``around`` characters before
    and four times as many after it, so the sample's size is bounded.
    """
    text = F.col(text_col)
    at = F.greatest(F.lit(1), F.length(F.regexp_extract(text, r"^[^0-9@]*+", 0)) - around)
    share = min(1.0, 40 * sample_rows / max(1, docs.count()))
    rows = (docs.where(text.rlike("[0-9@]")).select(F.substring(text, at, F.lit(5 * around)).alias("passage"))
            .where(F.xxhash64("passage") <= int(-2 ** 63 + share * (2 ** 64 - 2 ** 12)))
            .orderBy(F.xxhash64("passage"), "passage").limit(sample_rows).collect())
    return fit([r.passage for r in rows])


def _described(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def detect(text_col: Column | str, weights: np.ndarray) -> Column:
    """A struct of counts and digest of the patterns' spans, and all spans as text.

    Offsets are code points, end exclusive; a null text counts as empty. Repeated
    rows get equal results. Spans of different patterns may overlap; the model's
    overlap none, and of equally likely segmentations the one with fewer spans wins.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base, spans = find_spans(text, weights)
                counts = [sum(k == kind for k, _, _ in base) for kind in KINDS[:4]]
                rows.append((*counts, hashlib.sha256(_described(base).encode()).hexdigest(), _described(spans)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return found(text_col)


def mask(text_col: Column | str, weights: np.ndarray) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                parts, done = [], 0
                for kind, start, end in sorted(find_spans(text, weights)[1], key=lambda s: (s[1], -s[2])):
                    if start >= done:
                        parts += [text[done:start], f"<{kind}>"]
                    done = max(done, end)
                out.append("".join(parts) + text[done:] if parts else text)
            yield pd.Series(out, dtype=object)

    return masked(text_col)
