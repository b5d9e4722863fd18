"""Score texts by a bigram model with deleted interpolation.

A token's probability mixes a uniform, a unigram and a bigram estimate. The
weights depend on how often the preceding token occurs and are found by
expectation-maximisation on deleted counts: each training token is predicted
from counts that leave it out.

Counts grow with the corpus, so no task ever holds them all. Documents are cut
into chunks of bounded size; a chunk sends its distinct n-grams as sorted
arrays to the shards that own them and gets their totals back in that order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.workspace import Workspace

#: Tokens of a chunk and n-grams of a shard, about.
CHUNK_TOKENS, SHARD_GRAMS = 1_000_000, 1_000_000
#: Context-frequency buckets: powers of two.
BUCKETS = 40


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _packed(counts: np.ndarray) -> bytes:
    """Counts in the narrowest whole-number type that holds them, after a byte that says its width."""
    small = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([small.itemsize]) + counts.astype(small).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=f"<u{data[0]}", offset=1)


class Chunk:
    """Tokens of some documents as numbers into their own word list; 0 ends a document."""

    def __init__(self, row):
        self.ids = np.frombuffer(row.ids, dtype="<u4")
        self.hashes = np.frombuffer(row.hashes, dtype="<u8")
        self.lengths = np.asarray(row.lengths, dtype=np.int64)
        self.trains = np.repeat(np.asarray(row.trains, dtype=bool), self.lengths)
        self.before = np.r_[np.uint32(0), self.ids[:-1]]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams as sorted hashes, which one each token is, and their counts in training documents."""
        keys = self.hashes[self.ids]
        if order == 2:
            keys = _mix(self.hashes[self.before] * np.uint64(3) + np.uint64(1)) ^ keys
        keys, which = np.unique(_mix(keys), return_inverse=True)
        return keys, which, np.bincount(which, self.trains, minlength=len(keys)).astype("<u4")


def chunks(docs: DataFrame, trains: Column, text_col: str, id_col: str) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        words, rows, tokens = defaultdict(), [], 0
        words.default_factory = words.__len__
        words[b""] = 0

        def closed() -> pd.DataFrame:
            hashes = b"".join([xxhash.xxh64_digest(w) for w in words])
            row = (number, [r[0] for r in rows], [r[1] for r in rows], [len(r[2]) for r in rows],
                   np.concatenate([r[2] for r in rows]).astype("<u4").tobytes(), hashes)
            return pd.DataFrame([row], columns=["chunk", "doc_ids", "trains", "lengths", "ids", "hashes"])

        for batch in batches:
            for doc_id, text, train in zip(batch["doc_id"].astype(object), batch["text"], batch["train"]):
                found = (text or "").encode("utf-8", "surrogatepass").lower().split() + [b""]
                rows.append((None if pd.isna(doc_id) else doc_id, bool(train),
                             np.fromiter(map(words.__getitem__, found), np.uint32, len(found))))
                tokens += len(found)
                if tokens >= CHUNK_TOKENS:
                    yield closed()
                    number, rows, tokens = number + 1, [], 0
                    words.clear()
                    words[b""] = 0
        if rows:
            yield closed()

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), trains.alias("train")).mapInPandas(
        cut, f"chunk long, doc_ids array<{kind}>, trains array<boolean>, lengths array<int>, ids binary, hashes binary")


def with_counts(cut: DataFrame, shards: int, work: Workspace) -> DataFrame:
    """Add to each chunk the corpus-wide training counts of its n-grams, by order and shard."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)
        for batch in batches:
            for row in batch.itertuples():
                chunk = Chunk(row)
                for order in (1, 2):
                    keys, _, counts = chunk.grams(order)
                    ends = np.r_[0, np.searchsorted(keys, edges), len(keys)]
                    yield pd.DataFrame([(row.chunk, order, i, keys[a:b].tobytes(), _packed(counts[a:b]))
                                        for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b],
                                       columns=["chunk", "order", "shard", "keys", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(asked["keys"]), dtype="<u8")
        keys, which = np.unique(keys, return_inverse=True)
        totals = np.bincount(which, np.concatenate([_unpacked(c) for c in asked["counts"]]), minlength=len(keys)).astype("<u8")
        ends = np.cumsum([0] + [len(k) // 8 for k in asked["keys"]])
        out = asked[["chunk", "order", "shard"]].assign(totals=[_packed(totals[which[a:b]]) for a, b in zip(ends, ends[1:])])
        # How many distinct n-grams the shard knows is said once.
        out["known"] = [int((totals > 0).sum())] + [0] * (len(out) - 1)
        return out

    asked = cut.select("chunk", "trains", "lengths", "ids", "hashes").mapInPandas(
        ask, "chunk long, order int, shard int, keys binary, counts binary")
    told = asked.groupBy("order", "shard").applyInPandas(
        answer, "chunk long, order int, shard int, totals binary, known long")
    told = work.store(told.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("order", "shard", "totals"))).alias("told"),
        F.sum(F.when(F.col("order") == 1, F.col("known"))).alias("known")), "totals", codec="zstd")
    return work.store(cut.join(told, "chunk"), "counted", codec="zstd")


def _token_counts(row) -> tuple[Chunk, np.ndarray, np.ndarray, np.ndarray]:
    """Per token: the corpus-wide counts of itself, of the token before it and of both together."""
    chunk = Chunk(row)
    out = []
    for order in (1, 2):
        totals = np.concatenate([_unpacked(t["totals"]) for t in row.told if t["order"] == order])
        out.append(totals[chunk.grams(order)[1]].astype(np.float64))
    first = np.flatnonzero(chunk.ids == 0)[0]
    before = np.r_[out[0][first], out[0][:-1]]
    return chunk, out[0], before, out[1]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def _ratio(a: np.ndarray, b: np.ndarray | float) -> np.ndarray:
    return np.divide(a, b, out=np.zeros_like(a), where=np.asarray(b) > 0)


def mixture_weights(counted: DataFrame, n: int, distinct: int, rounds: int = 60) -> np.ndarray:
    """Weights of the uniform, unigram and bigram estimate per context bucket.

    What a round needs of the training tokens is only how many of them have
    which bucket and which two estimates, to half a power of two. That table
    is bounded and summed by Spark; the rounds run on it.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        level = lambda p: np.where(p > 0, np.clip(np.round(-2 * np.log2(np.maximum(p, 1e-30))), 0, 126), 127).astype(np.int64)
        for batch in batches:
            for row in batch.itertuples():
                chunk, own, context, both = _token_counts(row)
                own, context, both = (x[chunk.trains] - 1 for x in (own, context, both))
                # The first token's context is the end of some document, which need not be a training one.
                context = np.maximum(context, both)
                cell = _bucket(context) << 14 | level(_ratio(own, float(n - 1))) << 7 | level(_ratio(both, context))
                cell, tokens = np.unique(cell, return_counts=True)
                yield pd.DataFrame({"cell": cell, "tokens": tokens.astype("int64")})

    cells = counted.drop("doc_ids").mapInPandas(tally, "cell long, tokens long").groupBy("cell").agg(F.sum("tokens")).collect()
    cell = np.array([r[0] for r in cells], dtype=np.int64)
    tokens = np.array([r[1] for r in cells], dtype=np.float64)
    size = lambda level: np.where(level < 127, 2.0 ** (-level / 2), 0.0)
    estimates = np.stack([np.full(len(cell), 1 / (distinct + 1)), size(cell >> 7 & 127), size(cell & 127)], axis=1)
    weights = np.tile([0.1, 0.8, 0.1], (BUCKETS, 1))
    if not len(cell):
        return weights
    for _ in range(rounds):
        parts = weights[cell >> 14] * estimates
        parts *= (tokens / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(cell >> 14, p, minlength=BUCKETS) for p in parts.T], axis=1)
        sums += [0.01, 0.08, 0.01]  # keeps every weight above zero
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score(docs: DataFrame, trains: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Log10 probability of every text, from counts of the rows where ``trains`` is true.

    Tokens are words between ASCII white space with A-Z in lower case, then an
    end token; a null text has only the latter. Returns ``id_col``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigrams) and ``score`` (the mixture). Repeated
    rows count and come back as often as they are given. N-grams are told
    apart by 64-bit hashes.
    """
    work = Workspace(docs.sparkSession, "lm-scores")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    cut = work.store(chunks(docs, F.coalesce(trains, F.lit(False)), text_col, id_col), "chunks", codec="zstd")
    sizes = cut.select(F.explode(F.arrays_zip("lengths", "trains")).alias("d")).agg(
        F.sum("d.lengths").alias("all"), F.sum(F.when(F.col("d.trains"), F.col("d.lengths"))).alias("train")).first()
    if not sizes["all"]:
        return docs.sparkSession.createDataFrame([], schema)
    n = sizes["train"] or 0
    counted = with_counts(cut, -(-sizes["all"] // SHARD_GRAMS), work)
    work.drop(cut)
    distinct = counted.agg(F.sum("known")).first()[0]
    weights = mixture_weights(counted, n, distinct)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk, own, context, both = _token_counts(row)
                share = weights[_bucket(context)]
                p = share[:, 0] / (distinct + 1) + share[:, 1] * _ratio(own, float(n)) + share[:, 2] * _ratio(both, context)
                starts = np.cumsum(chunk.lengths) - chunk.lengths
                ids = pd.Series(list(row.doc_ids), dtype=object)
                yield pd.DataFrame({
                    id_col: ids, "n_tokens": chunk.lengths, "n_known": np.add.reduceat((own > 0).astype(np.int64), starts),
                    "train_tokens": n, "base_score": np.add.reduceat(np.log10((own + 1) / (n + distinct + 1)), starts),
                    "score": np.add.reduceat(np.log10(p), starts)})

    return counted.mapInPandas(judge, schema)
