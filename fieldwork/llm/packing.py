"""Pack documents into training sequences with their lexical neighbours.

Documents are tokenized once. Whole windows are cut from long ones on the
spot. What is left over is dealt into shards by content: a document's place
follows from a few of its terms, drawn by a hash that favours rare ones, so
documents that share much of their rare wording get the same draw and lie side
by side. Each shard has a BM25 index. A seed document's window is filled with
the best unused neighbours; the last one is cut to fit, and its rest seeds the
next window, so windows are full.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldwork.llm.workspace import Workspace

PIECE = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Terms that place a document.
DRAWN = 4
#: How the public vocabulary splits a text before it merges bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: The fast encoder cannot split longer runs of blanks.
LONG_BLANK = re.compile(r"\s{100000}")


@lru_cache(maxsize=1)
def fast_tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(vocabulary: str, text: str | None) -> np.ndarray:
    """Token ids of a text; none for null.

    ``vocabulary`` is the path of the vocabulary's files without their endings:
    ``.tiktoken`` (ranks) and ``.json``. Both give the same ids.
    """
    if text and len(text) >= 100_000 and LONG_BLANK.search(text):
        return np.array(tokenizer(f"{vocabulary}.json").encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return np.asarray(fast_tokenizer(f"{vocabulary}.tiktoken").encode_to_numpy(text or "", allowed_special="all"), dtype=np.uint32)


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _small(ids: np.ndarray) -> bytes:
    """Ids in two bytes each if they fit, else in four."""
    return ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4").tobytes()


def _ids(data: bytes, length: int) -> np.ndarray:
    return np.frombuffer(data, dtype="<u2" if len(data) == 2 * length else "<u4")


class Shard:
    """A BM25 index over some documents' ids; documents leave it as they are used.

    Terms of many documents are kept as rows of a dense matrix, the others as postings.
    """

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        n = len(docs)
        self.unused = np.ones(n, dtype=bool)
        lengths = np.fromiter(map(len, docs), np.int64, n)
        doc = np.repeat(np.arange(n), lengths)
        pairs, tf = np.unique(np.concatenate(docs).astype(np.int64) << 32 | doc, return_counts=True)
        term, doc = pairs >> 32, pairs & 0xFFFFFFFF
        starts = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
        df = np.diff(np.r_[starts, len(term)])
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        weight = (np.repeat(idf, df) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[doc] / lengths.mean()))).astype(np.float32)
        number = np.repeat(np.arange(len(df)), df)
        # Each document asks with all its terms that some other document has too.
        common, rare = df > max(1, n // 16), (df > 1) & (df <= max(1, n // 16))
        row = np.cumsum(common) - 1
        dense = common[number]
        self.dense = np.zeros((int(common.sum()), n), np.float32)
        self.dense[row[number[dense]], doc[dense]] = weight[dense]
        self.rows = _by_document(doc[dense], row[number[dense]], n)
        self.terms = _by_document(doc[rare[number]], (np.cumsum(rare) - 1)[number[rare[number]]], n)
        self.doc, self.weight, self.df = doc[rare[number]], weight[rare[number]], df[rare]
        self.begin = np.cumsum(self.df) - self.df
        self.here = np.arange(n)  # the document behind each column

    def _shrink(self) -> None:
        """Drop the used documents from the index once they are a quarter of it."""
        keep = self.unused[self.here]
        if 4 * keep.sum() > 3 * len(keep):
            return
        column, left = np.cumsum(keep) - 1, keep[self.doc]
        self.dense, self.here = np.compress(keep, self.dense, axis=1), self.here[keep]
        self.df = np.add.reduceat(np.r_[left, False].astype(np.int64), self.begin) * (self.df > 0) if len(self.df) else self.df
        self.begin = np.cumsum(self.df) - self.df
        self.doc, self.weight = column[self.doc[left]], self.weight[left]

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share terms with the seed, best first."""
        self._shrink()
        scores = np.zeros(len(self.here), np.float32)
        for row in self.rows[seed]:
            scores += self.dense[row]
        terms = self.terms[seed]
        n = self.df[terms]
        postings = np.repeat(self.begin[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        np.add.at(scores, self.doc[postings], self.weight[postings])
        scores *= self.unused[self.here]
        here = self.here
        least = np.partition(scores, -32)[-32] if len(scores) > 32 else 0.0
        for some in (np.flatnonzero((scores >= least) & (scores > 0)), np.flatnonzero((scores < least) & (scores > 0))):
            yield from here[some[np.argsort(-scores[some], kind="stable")]].tolist()


def _by_document(doc: np.ndarray, values: np.ndarray, n: int) -> list[np.ndarray]:
    order = np.argsort(doc, kind="stable")
    return np.split(values[order], np.searchsorted(doc[order], np.arange(1, n)))


class _Packer:
    """Fills windows with documents, given by key and length."""

    def __init__(self, window: int, sequence: int):
        self.window, self.sequence = window, sequence
        self.open: list[tuple[int, int, int]] = []
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, key: int, skip: int, length: int) -> int:
        """Put as much as fits of a document, from ``skip`` on, into the open window; return how much is left."""
        part = min(length, self.window - self.filled)
        self.open.append((key, skip, part))
        self.filled += part
        if self.filled == self.window:
            self._emit(self.open)
            self.open, self.filled = [], 0
        return length - part

    def _emit(self, pieces: list[tuple[int, int, int]]) -> None:
        offset = 0
        for key, skip, length in pieces:
            self.done.append((key, skip, length, self.sequence, offset))
            offset += length
        self.sequence += 1

    def close(self) -> None:
        """Deal the last window out over sequences of powers of two, which need no padding."""
        pieces, left = self.open, self.filled
        while left:
            size = 1 << left.bit_length() - 1
            left, room, part = left - size, size, []
            while room:
                key, skip, length = pieces.pop(0)
                part.append((key, skip, min(room, length)))
                if length > room:
                    pieces.insert(0, (key, skip + room, length - room))
                room -= min(room, length)
            self._emit(part)
        self.open, self.filled = [], 0


def pack_shard(waiting: list[np.ndarray], names: list, packer: _Packer, first_key: int = 0) -> None:
    """Pack documents (ids and name), one seed after the other.

    A document of the seed's own name is a repeat of it and no neighbour; it
    waits for a window of its own.
    """
    shard = Shard(waiting)

    def put(i: int) -> int:
        shard.unused[i] = False
        rest = packer.add(first_key + i, 0, len(waiting[i]))
        if rest:
            packer.add(first_key + i, len(waiting[i]) - rest, rest)
        return rest

    for seed in range(len(waiting)):
        source = seed if shard.unused[seed] else None
        if source is not None:
            put(source)
        while source is not None and packer.filled:
            near = None
            for near in shard.neighbours(source):
                if names[near] == names[source]:
                    continue
                if put(near) or not packer.filled:
                    break
            else:
                near = None  # none is left: the window goes on with the next seed
            source = near  # a cut neighbour's rest has opened a window and gets neighbours of its own


@lru_cache(maxsize=1)
def draw_order(size: int = 1 << 18) -> np.ndarray:
    """A random place for every id of a vocabulary, the same for all documents.

    Byte-pair vocabularies number their pieces from common to rare, so a high id
    stands for a rare piece and gets an early place more often.
    """
    return np.random.default_rng(0).exponential(size=size) / np.log(np.arange(size) + 2) ** 8


def drawn_terms(ids: np.ndarray) -> list[int]:
    """The first :data:`DRAWN` different terms of a document by :func:`draw_order`.

    Two documents draw the same first term as often as their rare wording agrees.
    """
    terms = np.unique(ids)
    terms = terms[np.argsort(draw_order()[terms % (1 << 18)], kind="stable")[:DRAWN]].tolist()
    return terms + [-1] * (DRAWN - len(terms))


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0,
         text_col: str = "text", id_col: str = "doc_id", shard_docs: int = 8192) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` tokens.

    A document is its token ids and ``end_id``; a null text has only the
    latter. Each id lies in one piece. Every sequence is a full window, but for
    a few per task whose lengths are powers of two. Columns: ``doc_id``,
    ``start`` and ``length`` of the piece in its document, ``ids_crc32`` of its
    ids as little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. Repeated rows are packed as often as they come. An empty
    table gives no pieces. ``vocabulary`` is explained at :func:`encode`. Each
    search looks at about ``shard_docs`` documents: more find better neighbours
    and take longer.
    """
    work = Workspace(docs.sparkSession, "packing")
    piece = PIECE.format(id=docs.schema[id_col].dataType.simpleString())
    columns = [c.split()[0] for c in piece.split(", ")]

    def frame(rows: list[tuple], names: list[str], like: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names, dtype="object")  # as floats, long numbers beside nulls would be rounded
        out["doc_id"] = out["doc_id"].infer_objects()
        return out.astype({"doc_id": like.dtype}) if out["doc_id"].notna().all() else out

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole windows, and rows without a sequence that carry the ids left over."""
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for i in range(0, len(batch), 250):
                some, rows = batch.iloc[i:i + 250], []
                for doc_id, text in zip(some["doc_id"], some["text"]):
                    ids = np.append(encode(vocabulary, text), np.uint32(end_id))
                    whole = len(ids) // window * window
                    for start in range(0, whole, window):
                        rows.append((doc_id, start, window, _crc(ids[start:start + window]), len(ids), sequence, 0, None, None))
                        sequence += 1
                    if whole < len(ids):
                        rows.append((doc_id, whole, len(ids) - whole, None, len(ids), None, None, _small(ids[whole:]), drawn_terms(ids[whole:])))
                yield frame(rows, [*columns, "ids", "terms"], batch["doc_id"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    table = work.store(texts.mapInPandas(cut, f"{piece}, ids binary, terms array<bigint>"), "pieces", "zstd")
    left = table.where("sequence_id is null").select("doc_id", "start", "length", "doc_tokens", "ids", "terms")
    n = left.count()
    if not n:
        return table.select(*columns)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in batch.itertuples(index=False)]
        packer = _Packer(window, 1 << 62 | TaskContext.get().partitionId() << 33)
        ids = [_ids(row.ids, row.length) for row in rows]
        borders = np.linspace(0, len(rows), max(1, round(len(rows) / shard_docs)) + 1).astype(int)
        for first, last in zip(borders, borders[1:]):
            if first < last:
                pack_shard(ids[first:last], [row.doc_id for row in rows[first:last]], packer, int(first))
        packer.close()
        for i in range(0, len(packer.done), 10000):
            out = [(rows[key].doc_id, rows[key].start + skip, take, _crc(ids[key][skip:skip + take]), rows[key].doc_tokens, sequence, offset)
                   for key, skip, take, sequence, offset in packer.done[i:i + 10000]]
            yield frame(out, columns, pd.Series([row.doc_id for row in rows[:1]]))

    place = [F.col("terms")[i] for i in range(DRAWN)]
    sorted_ = (left.repartitionByRange(max(1, round(n / (2 * shard_docs))), *place, "doc_id", "start")
               .sortWithinPartitions(*place, "doc_id", "start"))
    return table.where("sequence_id is not null").select(*columns).union(sorted_.drop("terms").mapInPandas(fill, piece))
