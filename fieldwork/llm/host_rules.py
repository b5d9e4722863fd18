"""Quality rules with host verdicts.

Each text is measured and judged by base rules. Failures are then added up per
host, each host's failure rate is drawn towards the overall one by a beta
prior fitted to the spread between hosts, and documents of hosts that mostly
fail are dropped too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.workspace import Workspace

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SPACE = [b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"]
_SYMBOLS = [bytes([c]) for c in b"#*$%&|<>"]


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated 3-word windows."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    chars = len(text or "") - sum(map(raw.count, _SPACE))
    symbols = sum(map(raw.count, _SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def measured(docs: DataFrame, text_col: str = "text") -> Column:
    """A struct column of :data:`MEASURES` for the texts of ``docs``."""

    @F.pandas_udf(MEASURES)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return measures(F.col(text_col))


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk by an empirical beta prior.

    ``judged`` has ``host`` and the boolean ``failed``; null hosts are left
    out. The prior's mean is the overall rate and its strength comes from the
    spread of the hosts' rates by the method of moments. Returns ``host``,
    ``docs``, ``failures`` and ``rate``.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    t = hosts.agg(F.count("*").alias("hosts"), F.sum("docs").alias("n"), F.sum("failures").alias("f"),
                  F.sum(F.col("docs") * F.col("docs").cast("double")).alias("nn"),
                  F.sum(F.col("failures") * F.col("failures").cast("double") / F.col("docs")).alias("ff")).first()
    mean = t.f / t.n if t.n else 0.0
    strength = 1.0
    if t.hosts > 1 and 0 < mean < 1:
        spread = (t.ff - mean * t.f) / (mean * (1 - mean)) - (t.hosts - 1)
        room = t.n - t.nn / t.n - (t.hosts - 1)
        related = min(max(spread / room if room > 0 else 0.0, 1e-4), 1 - 1e-4)
        strength = 1 / related - 1
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("docs") + strength))


def judge(docs: DataFrame, host_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
          max_host_rate: float = 0.5) -> DataFrame:
    """Measures and verdicts of every document.

    ``base_failed``: under 50 words, or over half the words in repeated 3-word
    windows. ``kept``: the document passes and its host's shrunk failure rate
    is at most ``max_host_rate``. A null text counts as empty; documents
    without a host are judged by themselves alone. Returns ``id_col``, the
    measures, ``base_failed``, ``host_rate`` (null without a host) and ``kept``.
    """
    work = Workspace(docs.sparkSession, "host-rules")
    base = work.store(
        docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), measured(docs, text_col).alias("m"))
        .select("id", "host", "m.*")
        .withColumn("failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "measures")
    rates = work.store(host_rates(base).select("host", F.col("rate").alias("host_rate")), "rates")
    return base.join(rates, "host", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), "host_rate",
        (~F.col("failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"))
