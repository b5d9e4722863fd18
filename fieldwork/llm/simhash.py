"""Near-duplicate documents by SimHash fingerprints and a pigeonring search.

Fingerprints of 64 bits are cut into a ring of ``2 * max_bits + 1`` segments.
If two fingerprints differ in at most ``max_bits`` bits, some segment starts a
chain along the ring whose first ``n`` segments differ in at most
``n * max_bits / segments`` bits, for every ``n``. So the first two segments of
that chain agree, and of the next two at most one differs: three equal
segments at known places are the key on which candidates meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import connected_components
from fieldwork.llm.workspace import Workspace

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, seed) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _mask(segments: list[tuple[int, int]], chosen: list[int]) -> int:
    value = sum(((1 << width) - 1) << start for start, width in {segments[i % len(segments)] for i in chosen})
    return value - (1 << BITS) if value >> (BITS - 1) else value


def pigeonring_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one long column ``fp`` of distinct values.
    """
    n = 2 * max_bits + 1
    bounds = [BITS * i // n for i in range(n + 1)]
    ring = [(a, b - a) for a, b in zip(bounds, bounds[1:])]
    keys = []
    for start in range(n):
        # Chains whose next two segments differ in one bit at most keep one of them whole.
        nexts = [[start, start + 1, start + 2], [start, start + 1, start + 3]] if n > 3 else [[start, start + 1]]
        keys += [(start, _mask(ring, chosen)) for chosen in nexts]
    slots = F.array(*[
        F.struct(F.lit(i).cast("tinyint").alias("slot"), F.lit(start).cast("tinyint").alias("start"),
                 F.col("fp").bitwiseAND(F.lit(mask)).alias("part"))
        for i, (start, mask) in enumerate(keys)])
    entries = prints.select("fp", F.explode(slots).alias("k")).select("fp", "k.*")
    pairs = (entries.withColumnRenamed("fp", "a")
             .join(entries.select("slot", "part", F.col("fp").alias("b")), ["slot", "part"])
             .where("a < b").withColumn("diff", F.col("a").bitwiseXOR(F.col("b"))))
    within = F.lit(False)
    for start in range(n):
        chain = F.col("start") == start
        for length in range(1, n + 1):
            mask = _mask(ring, list(range(start, start + length)))
            chain = chain & (F.bit_count(F.col("diff").bitwiseAND(F.lit(mask))) <= length * max_bits // n)
        within = within | chain
    return pairs.where(within).where(F.bit_count("diff") <= max_bits).select("a", "b").distinct()


def near_duplicate_groups(prints: DataFrame, work: Workspace, id_col: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """Component of every distinct fingerprint of ``prints`` (columns ``id_col``, ``fp``).

    Returns ``fp``, ``root`` (smallest fingerprint of the component) and
    ``component_id``, the smallest id of a document reachable through links of
    at most ``max_bits`` bits. Equal fingerprints are one node, so copies are
    never paired. Null ids are passed over; a component with no other ids has
    a null ``component_id``.
    """
    nodes = work.store(prints.groupBy("fp").agg(F.min(id_col).alias("least_id")), "nodes")
    roots = connected_components(pigeonring_links(nodes.select("fp"), max_bits), work).withColumnRenamed("node", "fp")
    rooted = work.store(nodes.join(roots, "fp", "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root")), "rooted")
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return work.store(rooted.join(ids, "root").select("fp", "root", "component_id"), "groups")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                   text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Null and empty texts have fingerprint zero, which links like any other;
    repeated rows come back as often as they came; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.store(docs.select(F.col(id_col), fingerprint_column(text_col, shingle_words).alias("fp")), "prints")
    groups = near_duplicate_groups(prints, work, id_col, max_bits)
    return prints.join(groups, "fp").select(
        id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                  text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group.

    The smallest id stays, null ids last; of repeated rows one stays. All
    columns are returned as they came.
    """
    work = Workspace(docs.sparkSession, "simhash-filter")
    columns = docs.columns
    rows = work.store(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"), fingerprint_column(text_col, shingle_words).alias("fp")), "rows")
    groups = near_duplicate_groups(rows.select("id", "fp"), work, "id", max_bits)
    # Copies are reduced to one line a fingerprint before anything is joined, and the texts meet only
    # the list of rows that go: it is the shorter one, and while Spark can broadcast it no text is shuffled.
    prints = (rows.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first"), F.count("*").alias("n"))
              .join(groups.select("fp", "root"), "fp"))
    leaders = prints.groupBy("root").agg(F.min("first").alias("leader"))
    shared = prints.join(leaders, "root").where("n > 1 or first.row <> leader.row").select("fp", F.col("leader.row").alias("stays"))
    surplus = rows.select("row", "fp").join(shared, "fp").where("row <> stays").select("row")
    return rows.join(work.store(surplus, "surplus"), "row", "left_anti").select("doc.*")
