"""What each text filter removes, in every order in which the filters can run.

Each document fails some of five filters. How many documents fail exactly the
same ones is all that any order's counts depend on, so the documents are
counted once per set of failures and the orders are worked out from there.

The last filter looks for texts that occur earlier. A counting Bloom filter,
merged from one sketch per partition, clears the texts that occur only once;
what is left is grouped by whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.workspace import Workspace

#: Too short, too few distinct words, too many capitals, unwanted symbols, repeated text.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

#: A segment of the sketch has 2^16 counters; there are 8 for every text, and each text raises 3.
SEGMENT, PER_TEXT, RAISED = 1 << 16, 8, 3

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_BREAK = regex.compile(rb"[\x20\x09-\x0D]")
_STRETCH = 1 << 20


def failures(text: str) -> int:
    """The filters that a text fails by itself, one bit each."""
    raw = text.encode("utf-8", "surrogatepass")
    n, distinct, start = 0, set(), 0
    while start < len(raw):
        found = _BREAK.search(raw, start + _STRETCH)
        stop = found.end() if found else len(raw)
        words = raw[start:stop].split()
        n, start = n + len(words), stop
        distinct.update(words)
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    failed = [n < 200, 100 * len(distinct) < 50 * n, 100 * capitals > 2 * len(text), any(c in raw for c in b"#$%&*|")]
    return sum(1 << i for i, f in enumerate(failed) if f)


def _partial_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per segment, the counters that this partition's texts raise; twice stands for twice or more."""
    batches = list(batches)
    if batches:
        hashes, segments = (np.concatenate([b[c].to_numpy() for b in batches]) for c in ("hash", "segment"))
        raised = np.concatenate([segments * SEGMENT + ((hashes >> (16 * i)) & (SEGMENT - 1)) for i in range(RAISED)])
        counters, times = np.unique(raised, return_counts=True)
        counters = np.repeat(counters, np.minimum(times, 2))
        segment, first = np.unique(counters // SEGMENT, return_index=True)
        parts = np.split((counters % SEGMENT).astype("<u2"), first[1:])
        yield pd.DataFrame({"segment": segment, "counters": [p.tobytes() for p in parts]})


def _merged_sketch(parts: pd.DataFrame) -> pd.DataFrame:
    times = np.bincount(np.frombuffer(b"".join(parts["counters"]), dtype="<u2"), minlength=SEGMENT)
    shared = np.packbits(times > 1, bitorder="little").view("<i8")
    return pd.DataFrame({"segment": parts["segment"].iloc[:1], "shared": [shared]})


def possible_repeats(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` that a counting Bloom filter over ``digest`` cannot clear.

    No repeated digest is ever cleared. Of the others about one in thirty stays.
    """
    segments = max(1, -(-texts.count() * PER_TEXT // SEGMENT))
    hashed = texts.withColumn("hash", F.xxhash64("digest")).withColumn("segment", F.pmod(F.xxhash64("hash"), F.lit(segments)))
    sketch = (hashed.select("hash", "segment").mapInPandas(_partial_sketches, "segment long, counters binary")
              .groupBy("segment").applyInPandas(_merged_sketch, "segment long, shared array<bigint>"))
    counter = "(shiftrightunsigned(hash, {}) & 65535)"
    is_shared = " and ".join(f"getbit(shared[int({c} div 64)], int({c} % 64)) = 1" for c in (counter.format(16 * i) for i in range(RAISED)))
    return hashed.join(sketch, "segment").where(is_shared).select(texts.columns)


def repeats(texts: DataFrame, work: Workspace) -> DataFrame:
    """The rows of ``texts`` whose ``digest`` also has a row with a smaller ``id``."""
    suspects = work.store(possible_repeats(texts.where("id is not null")), "suspects")
    firsts = suspects.groupBy("digest").agg(F.min("id").alias("id"))
    return suspects.join(firsts, ["id", "digest"], "left_anti")


def _orders() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every step of every order, and per result the weight of each set of failures in it."""
    sets = np.arange(1 << len(FILTERS))
    n_orders = len(list(permutations(FILTERS)))
    n_failed = np.array([max(1, int(s).bit_count()) for s in sets])
    steps, weights = [], {name: [] for name in ("kept", "removed", "redundant", "unique_fails", "shapley")}
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            fails, gone = sets & own > 0, sets & earlier > 0
            steps.append(("".join(order), step))
            weights["kept"].append(~fails & ~gone)
            weights["removed"].append(fails & ~gone)
            weights["redundant"].append(fails & gone)
            weights["unique_fails"].append(sets == own)
            weights["shapley"].append(fails * (n_orders // n_failed))  # each failed filter comes first equally often
            earlier |= own
    return steps, {name: np.array(rows, dtype="int64") for name, rows in weights.items()}


def effects(counts: DataFrame) -> DataFrame:
    """Every order's counts per ``part``, from the documents per ``part`` and set of ``failed`` filters.

    ``counts`` has ``part``, ``failed``, ``docs``, ``good`` and ``toxic``, one row per part and set.
    """
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def worked_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, weights = _orders()
        for batch in batches:
            for part, sets in zip(batch["part"], batch["sets"]):
                docs, good, toxic = np.zeros((3, 1 << len(FILTERS)), dtype="int64")
                for s in sets:
                    docs[s["failed"]], good[s["failed"]], toxic[s["failed"]] = s["docs"], s["good"], s["toxic"]
                out = pd.DataFrame(steps, columns=["filter_order", "step"]).assign(part=part)
                out = out.assign(**{name: w @ docs for name, w in weights.items()})
                yield out.assign(good_lost=weights["removed"] @ good, toxic_lost=weights["removed"] @ toxic)

    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("sets"))
    return sets.mapInPandas(worked_out, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Effects of the filters :data:`FILTERS` on each part of ``docs``, for every order and step.

    A document repeats if a smaller id has the same text anywhere in ``docs``;
    texts are told apart by their SHA-256. ``labels`` has ``id_col``,
    ``quality`` and ``toxic``; documents without a label count as neither good
    nor toxic, and repeated labels as one that is good or toxic if any is. A
    null text counts as empty, a null part as the part with the empty name. A
    document without an id neither repeats others nor is repeated. Rows with
    the same id and text each count and do not repeat each other. An empty
    table has no parts and gives no rows. Returns ``part``, ``filter_order``,
    ``step``, ``kept``, ``removed``, ``redundant``, ``unique_fails``,
    ``good_lost``, ``toxic_lost`` and ``shapley``.
    """

    @F.pandas_udf("int")
    def failed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([failures(t) for t in texts], dtype="int32")

    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = (labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                   F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")))
    judged = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         failed(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    work = Workspace(docs.sparkSession, "filter-audit")
    judged = work.store(judged.join(marked, "id", "left").fillna(0, ["good", "toxic"]), "judged")

    # A repeated text moves from the set of its other failures to that set with the last filter added.
    moved = repeats(judged, work)
    changes = [judged.selectExpr("part", "failed", "1 as n", "good", "toxic"),
               moved.selectExpr("part", "failed", "-1 as n", "-good as good", "-toxic as toxic"),
               moved.selectExpr("part", f"failed | {REPEATED} as failed", "1 as n", "good", "toxic")]
    counts = changes[0].union(changes[1]).union(changes[2]).groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    return effects(counts)
