"""Language of a text by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
a forward pass; a text's is the product over its words. Words are runs of
letters in lower case.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_RUN = re.compile(r"[^\W\d_]+")
#: Longer letter runs are scored in parts of this many letters, which keeps products above the smallest double.
PART = 32
#: Words whose scores a task keeps for later rows.
KEPT_WORDS = 200_000
#: Probability of a letter that no piece covers, the same for every language.
FOREIGN = 1e-8
#: No piece is less likely than this, so a part's product stays above the smallest double however large the corpus.
LEAST = 1e-9


def words_of(text: str | None) -> list[str]:
    """Lower-case letter runs in parts of at most :data:`PART` letters."""
    out = []
    for run in _RUN.findall((text or "").lower()):
        if not run.isalpha():  # numerals such as superscripts count as word characters
            run = "".join(c for c in run if c.isalpha())
        if len(run) > PART:
            out += [run[i:i + PART] for i in range(0, len(run), PART)]
        elif run:
            out.append(run)
    return out


def vocabulary(path: str) -> list[str]:
    """Pieces of a sentencepiece model, the mark of a word's start included."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


def piece_counts(docs: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each piece occurs per language, by the vocabulary's own segmentation.

    Rows without a language are passed over. Counts are summed per task first.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            found = defaultdict(Counter)
            for text, lang in zip(batch["text"], batch["lang"]):
                found[lang].update(words_of(text))
            for lang, words in found.items():
                pieces = model.encode(list(words), num_threads=1)
                totals = np.bincount(np.concatenate([np.asarray(p, dtype=np.int64) for p in pieces] or [np.zeros(0, np.int64)]),
                                     np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(p) for p in pieces]),
                                     minlength=model.get_piece_size())
                ids = np.flatnonzero(totals)
                yield pd.DataFrame({"lang": lang, "piece": ids.astype("int32"), "n": totals[ids].astype("int64")})

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    return (rows.mapInPandas(count, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")))


class PieceModel:
    """Piece probabilities per language; its size is the vocabulary times the languages."""

    def __init__(self, pieces: list[str], counts: list[tuple[str, int, int]], smoothing: float = 0.1):
        self.langs = sorted({lang for lang, _, _ in counts})
        table = np.full((len(pieces), len(self.langs)), smoothing)
        at = {lang: i for i, lang in enumerate(self.langs)}
        for lang, piece, n in counts:
            table[piece, at[lang]] += n
        self.prob = np.vstack([np.maximum(table / table.sum(axis=0), LEAST), np.full(len(self.langs), FOREIGN)])
        # The pieces as a tree: edges are (node, letter) in one sorted array, nodes carry the piece they end.
        nodes, edges, self.piece_at = {"": 0}, [], [-1]
        for i, piece in enumerate(pieces):
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    edges.append((nodes[piece[:end - 1]] << 21 | ord(piece[end - 1]), len(nodes)))
                    nodes[piece[:end]] = len(nodes)
                    self.piece_at.append(-1)
            self.piece_at[nodes[piece]] = i
        edges = np.array(sorted(edges), dtype=np.int64).reshape(-1, 2)
        self.edges, self.child, self.piece_at = edges[:, 0].copy(), edges[:, 1].copy(), np.array(self.piece_at)

    def spans(self, words: list[str]) -> np.ndarray:
        """Every piece found in every word: end, word, start and piece, in this order."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        letters = np.frombuffer("".join(["▁" + w for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        first = np.cumsum(lengths) - lengths
        at = np.arange(len(letters))
        here, node, found, covered = at, np.zeros_like(at), [], np.zeros(len(at), dtype=bool)
        step = 0
        while len(here) and len(self.edges):
            wanted = node << 21 | letters[here + step]
            place = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            on = self.edges[place] == wanted
            here, node, step = here[on], self.child[place[on]], step + 1
            whole = self.piece_at[node] >= 0
            if step == 1:
                covered[here[whole]] = True
            found.append((here[whole], np.full(whole.sum(), step), self.piece_at[node[whole]]))
            on = here + step < (first + lengths)[word[here]]
            here, node = here[on], node[on]
        bare = at[~covered]
        found.append((bare, np.ones_like(bare), np.full_like(bare, len(self.prob) - 1)))
        start, length, piece = (np.concatenate(column) for column in zip(*found))
        inside = start - first[word[start]]
        out = np.column_stack([inside + length, word[start], inside, piece])
        return out[np.argsort(out[:, 0] * len(words) + out[:, 1])]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, all segmentations summed."""
        spans = self.spans(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        forward = np.zeros((int(lengths.max(initial=0)) + 1, len(words), len(self.langs)))
        forward[0] = 1.0
        ends = np.searchsorted(spans[:, 0], np.arange(len(forward) + 1))
        for end in range(1, len(forward)):
            part = spans[ends[end]:ends[end + 1]]
            if len(part):
                first = np.flatnonzero(np.r_[True, part[1:, 1] != part[:-1, 1]])
                forward[end, part[first, 1]] = np.add.reduceat(forward[part[:, 2], part[:, 1]] * self.prob[part[:, 3]], first)
        return np.log(forward[lengths, np.arange(len(words))])

    def text_scores(self, texts: list[list[str]], kept: dict[str, int], scores: list[np.ndarray]) -> np.ndarray:
        """Log probability of each text (a list of words); ``kept`` and ``scores`` hold known words between calls."""
        new = list({w for t in texts for w in t if w not in kept})
        for i in range(0, len(new), 5000):
            some = new[i:i + 5000]
            base = len(kept)
            kept.update((w, base + j) for j, w in enumerate(some))
            scores.append(self.word_scores(some))
        if len(scores) > 1:
            scores[:] = [np.vstack(scores)]
        out = np.zeros((len(texts), len(self.langs)))
        for i, t in enumerate(texts):
            if t:
                out[i] = scores[0][np.fromiter(map(kept.__getitem__, t), np.int64, len(t))].sum(axis=0)
        return out


def train(docs: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang") -> PieceModel:
    """Learn piece probabilities from all labelled rows of ``docs``."""
    counts = piece_counts(docs, model_file, text_col, lang_col).collect()  # vocabulary times languages at most
    return PieceModel(vocabulary(model_file), [(r.lang, r.piece, r.n) for r in counts])


def judged(docs: DataFrame, model: PieceModel, text_col: str = "text") -> Column:
    """A struct column for the texts of ``docs``: ``lang_pred`` and ``score`` (posterior probability, equal priors).

    A null text, one without letters, or a model without languages gives
    ``und`` and 0. Ties go to the smaller label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, kept, scores = shared.value, {}, []
        for texts in batches:
            labels, sure = [], []
            for i in range(0, len(texts), 500):
                words = [words_of(t) for t in texts.iloc[i:i + 500]]
                if not known.langs:
                    words = [[] for _ in words]
                    totals = np.zeros((len(words), 1))
                else:
                    totals = known.text_scores(words, kept, scores)
                best = totals.argmax(axis=1)
                odds = np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
                labels += [known.langs[b] if w else UNKNOWN for b, w in zip(best, words)]
                sure += [1 / o if w else 0.0 for o, w in zip(odds, words)]
                if len(kept) > KEPT_WORDS:
                    kept.clear()
                    scores.clear()
            yield pd.DataFrame({"lang_pred": labels, "score": sure})

    return judge(F.col(text_col))


def predict(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add the columns of :func:`judged` to every row, repeated ones included.

    Columns of ``docs`` with their names are replaced. An empty table stays empty.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*rest, judged(docs, model, text_col).alias("_judged")).select(*rest, "_judged.*")


def fold(id_col: Column | str, folds: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text; null for a null id."""
    return F.crc32((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string").cast("binary")) % folds
