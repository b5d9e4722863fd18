"""Fill-in-the-middle examples: texts cut at two unit borders and put in a new order.

One match of a repeated group keeps the end of every repetition, so a single
call yields both the number of units and every place where a cut may fall.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts are matched in stretches of at least so many characters, each up to a line break.
STRETCH = 1 << 20


def unit_ends(text: str, units: regex.Pattern) -> list[int]:
    """The end of every repetition of the pattern's first group."""
    ends, start = [], 0
    while start < len(text):
        stop = text.find("\n", start + STRETCH) + 1 or len(text)
        ends += units.fullmatch(text, start, stop).ends(1)
        start = stop
    return ends


def rearrange(text: str, key: str, units: regex.Pattern, rate: int, suffix_first: int) -> tuple:
    """Number of units, form, length of prefix and middle, and the new text."""
    ends = unit_ends(text, units)
    draw = sha256(key.encode()).hexdigest()
    first, second, chosen, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    borders = [0, *ends]
    low, high = sorted((borders[first % len(borders)], borders[second % len(borders)]))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < suffix_first:
        return len(ends), "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends), "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINES,
                   seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """One training example per row of ``docs``.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    those as suffix, prefix, middle (``spm``) and the others as prefix, suffix,
    middle (``psm``). The draws depend on ``seed`` and the id only, so repeated
    rows give repeated examples and reruns agree. Empty texts and texts that
    hold a marker stay ``plain``, with null ``prefix_chars`` and
    ``middle_chars``. A null text counts as empty, a null id as an empty one.
    ``unit`` must match every text when repeated and may not reach over a line
    break. Returns ``id_col``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def example(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        units = regex.compile(f"({unit})*")
        for keys, texts in batches:
            rows = [rearrange(t, k, units, rate, suffix_first) for k, t in zip(keys, texts)]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    made = docs.select(F.col(id_col), example(key, F.coalesce(F.col(text_col), F.lit(""))).alias("made"))
    return made.select(id_col, "made.*")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` started from."""

    @F.pandas_udf("string")
    def rebuilt(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([rebuild(o, f) for o, f in zip(outputs, forms)], dtype="object")

    return rebuilt(output, form)


def rebuild(output: str, form: str) -> str:
    if form == "plain":
        return output
    between = SUFFIX if form == "psm" else PREFIX
    head, _, rest = output[len(PREFIX):].partition(between)
    tail, _, middle = rest.partition(MIDDLE)
    return head + middle + tail if form == "psm" else tail + middle + head
