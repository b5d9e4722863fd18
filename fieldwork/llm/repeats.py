"""Remove long byte strings that occur earlier in the corpus.

The index is a family of sorted suffix arrays whose sizes grow geometrically.
Documents come in order, cut into batches. A batch's suffixes are sorted,
scanned against each level for long matches and added as a new level; levels
of equal size are merged. The index is split into shards by content, so that
each shard is one small task that sees the batches in order.

Only some suffixes are indexed. A string of ``length`` bytes is represented by
the least hash among its :data:`ANCHOR`-byte substrings, so equal strings have
the same anchor. The strings that share an anchor follow one another; together
they are its context. Most contexts were either seen earlier as a whole or hold
nothing that occurs elsewhere. The strings of the others are looked up one by
one. Since only equality matters, suffixes are sorted by a hash of the context
and not by their letters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.workspace import Workspace

ANCHOR = 32
#: Bytes of text in a batch and suffixes in a shard, about.
BATCH_BYTES, SHARD_SUFFIXES = 2_000_000, 500_000
FRESH, SEEN, PARTLY = 0, 1, 2
_U = np.uint64
_BASE, _INVERSE = _U(0x9E3779B97F4A7C15), _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _U(30)) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ x >> _U(27)) * _U(0x94D049BB133111EB)
    return x ^ x >> _U(31)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.r_[_U(1), np.full(n - 1, b)]) for b in (_BASE, _INVERSE))


class Batch:
    """The text of some documents, with hashes of any of its substrings."""

    def __init__(self, text: bytes, lengths: np.ndarray, length: int):
        self.text, self.length = np.frombuffer(text, dtype=np.uint8), length
        n = len(self.text)
        power, self.inverse = _powers(1 << max(n, BATCH_BYTES).bit_length())
        self.sums = np.r_[_U(0), np.cumsum(_LETTERS[self.text] * power[:n], dtype=np.uint64)]
        self.ends = np.cumsum(lengths)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def contexts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last string of each context, the anchor's hash and the context's hash."""
        n, width = len(self.text), self.length - ANCHOR + 1
        if n < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        at = np.arange(n - ANCHOR + 1)
        places = _U((1 << n.bit_length()) - 1)
        # The least hash wins and then the first place, both in one number.
        least = self.hashes(at, at + ANCHOR) & ~places | at.astype(np.uint64)
        step = 1
        while 2 * step <= width:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        count = n - self.length + 1
        least = np.minimum(least[:count], least[width - step:width - step + count]) & places
        inside = np.ones(count, dtype=bool)
        for end in self.ends[:-1]:  # no string crosses the end of a document
            inside[max(0, end - self.length + 1):end] = False
        string = np.flatnonzero(inside)
        anchor = least[string].astype(np.int64)
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (string[1:] != string[:-1] + 1)][:len(string)]
        first, anchor = string[new], anchor[new]
        last = string[np.r_[np.flatnonzero(new)[1:], len(string)].astype(np.int64) - 1] if len(string) else string
        # Anchors have small hashes, being the least of many; mixed again they spread evenly over the shards.
        return first, last, _mix(self.hashes(anchor, anchor + ANCHOR) + _U(1)), self.hashes(first, last + self.length)

    def strings(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and hash of every string of some contexts."""
        counts = last - first + 1
        place = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return place, self.hashes(place, place + self.length)


class Levels:
    """Sorted arrays of suffix hashes; two of about one size become one."""

    def __init__(self):
        self.arrays: list[np.ndarray] = []

    def scan(self, new: np.ndarray) -> np.ndarray:
        """Which of the sorted ``new`` are in some level."""
        found = np.zeros(len(new), dtype=bool)
        for level in self.arrays:
            place = np.minimum(np.searchsorted(level, new), len(level) - 1)
            found |= level[place] == new
        return found

    def add(self, new: np.ndarray) -> None:
        if len(new):
            self.arrays.append(new)
        while len(self.arrays) > 1 and len(self.arrays[-2]) < 2 * len(self.arrays[-1]):
            self.arrays.append(np.sort(np.concatenate([self.arrays.pop(), self.arrays.pop()]), kind="stable"))


def _distinct_first(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by the keys and then by place, and where in it a new key begins."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, new


def _dealt(number: int, shards: int, keys: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """Rows of sorted keys, and what belongs to them, for the shards that own them."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)
    ends = np.r_[0, np.searchsorted(keys, edges), len(keys)]
    return pd.DataFrame([(number, i, *(c[a:b].tobytes() for c in (keys, *columns))) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b],
                        columns=["batch", "shard", "keys", "contexts"][:3 + len(columns)])


def _scan_contexts(shard: pd.DataFrame) -> pd.DataFrame:
    """Tell each batch which contexts were seen earlier, and which anchors have other contexts as well."""
    shard, levels, met = shard.sort_values("batch"), Levels(), []
    for keys, contexts in zip(shard["keys"], shard["contexts"]):
        anchor, context = np.frombuffer(keys, dtype="<u8"), np.frombuffer(contexts, dtype="<u8")
        suffix = _mix(anchor + _U(1)) ^ context
        order = np.argsort(suffix)
        seen = np.empty(len(order), dtype=bool)
        seen[order] = levels.scan(suffix[order])
        levels.add(suffix[order][~seen[order]])
        met.append((anchor, seen))
    anchors, times = np.unique(np.concatenate([a[~seen] for a, seen in met]), return_counts=True)
    several = anchors[times > 1]
    told = [np.where(seen, SEEN, np.where(np.isin(a, several), PARTLY, FRESH)).astype(np.uint8).tobytes() for a, seen in met]
    return shard[["batch", "shard"]].assign(told=told)


def _scan_strings(shard: pd.DataFrame) -> pd.DataFrame:
    """Tell each batch which single strings were seen earlier."""
    shard, levels, told = shard.sort_values("batch"), Levels(), []
    for keys in shard["keys"]:
        string = np.frombuffer(keys, dtype="<u8")
        seen = levels.scan(string)
        levels.add(string[~seen])
        told.append(np.packbits(seen).tobytes() + bytes([-len(seen) % 8]))
    return shard[["batch", "shard"]].assign(told=told)


def _open(row, length: int) -> tuple[Batch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    batch = Batch(zlib.decompress(row.text), np.asarray(row.lengths, dtype=np.int64), length)
    first, last, anchor, context = batch.contexts()
    order, new = _distinct_first(anchor, context)
    return batch, first[order], last[order], np.stack([anchor[order], context[order]]), new


def _own_strings(row, length: int):
    """Repeated contexts of a batch, and the strings of contexts that are repeated in part."""
    batch, first, last, _, new = _open(row, length)
    told = np.frombuffer(b"".join(t["told"] for t in row.contexts), dtype=np.uint8)
    state = np.full(len(first), SEEN, dtype=np.uint8)  # a context's second place in the batch is a repeat
    state[new] = told
    place, string = batch.strings(first[state == PARTLY], last[state == PARTLY])
    order = np.lexsort((place, string))
    place, string = place[order], string[order]
    fresh = np.r_[True, string[1:] != string[:-1]][:len(string)]
    return batch, first[state == SEEN], last[state == SEEN], place, string, fresh


def without_repeats(docs: DataFrame, length: int = 100, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every text without the bytes of any ``length``-byte string that also starts earlier.

    Earlier means a smaller id (null ids first) or an earlier place in the same
    document; strings are judged on the input, may overlap and never cross
    documents. Documents with equal ids are ordered by a hash of their text. A
    null text counts as empty. Returns ``id_col``, ``n_bytes``, ``removed``
    (spans of bytes, end exclusive) and ``kept``, the remaining bytes, which may
    cut through a character. Strings are told apart by 64-bit hashes.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    work = Workspace(spark, "repeats")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        closed = lambda: pd.DataFrame([(number, ids, [len(t) for t in texts], zlib.compress(b"".join(texts), 1))],
                                      columns=["batch", "doc_ids", "lengths", "text"])
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype(object), frame["text"]):
                ids.append(None if pd.isna(doc_id) else doc_id)
                texts.append((text or "").encode("utf-8", "surrogatepass"))
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield closed()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield closed()

    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    schema = f"batch long, doc_ids array<{kind}>, lengths array<int>, text binary"
    batches = work.store(ordered.mapInPandas(cut, schema), "batches")
    size = batches.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    shards = int(size * 2 // ((length - ANCHOR + 2) * SHARD_SUFFIXES)) + 1

    def ask_contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                _, _, _, keys, new = _open(row, length)
                yield _dealt(row.batch, shards, keys[0][new], keys[1][new])

    def ask_strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                *_, string, fresh = _own_strings(row, length)
                yield _dealt(row.batch, shards, string[fresh])

    def joined(batches: DataFrame, told: DataFrame, name: str) -> DataFrame:
        told = told.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("shard", "told"))).alias(name))
        nothing = F.array().cast("array<struct<shard:int,told:binary>>")
        return batches.join(work.store(told, name), "batch", "left").withColumn(name, F.coalesce(name, nothing))

    asked = batches.drop("doc_ids").mapInPandas(ask_contexts, "batch long, shard int, keys binary, contexts binary")
    told = asked.groupBy("shard").applyInPandas(_scan_contexts, "batch long, shard int, told binary")
    scanned = work.store(joined(batches, told, "contexts"), "scanned")
    work.drop(batches)
    asked = scanned.drop("doc_ids").mapInPandas(ask_strings, "batch long, shard int, keys binary")
    told = asked.groupBy("shard").applyInPandas(_scan_strings, "batch long, shard int, told binary")

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                batch, first, last, place, _, fresh = _own_strings(row, length)
                repeated = ~fresh
                repeated[fresh] = np.concatenate([np.zeros(0, bool)] + [
                    np.unpackbits(np.frombuffer(t["told"][:-1], np.uint8))[:8 * (len(t["told"]) - 1) - t["told"][-1]].astype(bool)
                    for t in row.strings])
                n = len(batch.text)
                edges = np.bincount(np.r_[first, place[repeated]], minlength=n + 1) - np.bincount(
                    np.r_[last + length, place[repeated] + length], minlength=n + 1)
                gone = np.cumsum(edges)[:n] > 0
                rows = []
                for doc_id, size, end in zip(row.doc_ids, row.lengths, batch.ends):
                    text, out = batch.text[end - size:end], gone[end - size:end]
                    turns = np.flatnonzero(np.diff(np.r_[False, out, False].astype(np.int8)))
                    rows.append((doc_id, int(size), [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)], text[~out].tobytes()))
                for i in range(0, len(rows), 1000):
                    some = list(zip(*rows[i:i + 1000]))
                    yield pd.DataFrame({id_col: pd.Series(some[0], dtype=object), "n_bytes": some[1], "removed": some[2], "kept": some[3]})

    return joined(scanned, told, "strings").mapInPandas(
        clean, f"{id_col} {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
