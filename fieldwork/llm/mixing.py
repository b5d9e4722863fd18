"""Mix sources to target weights: whole epochs first, then a weighted sample.

Everything is DataFrame expressions. The sample is Efraimidis-Spirakis: each
document draws an exponential key ``-ln(u) / quality`` and a source takes its
documents in key order until its word budget is filled. The order is never
sorted as a whole: words are summed per bin of the key, and only the bin in
which the budget runs out is sorted to find the last document taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
_NOISE = "#*$%&|<>{}[]=_~^\\/0123456789"


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_text_share(text: Column | str) -> Column:
    """Quality weight from 0.1 to 1 that falls with the share of digits and markup signs."""
    text = F.col(text) if isinstance(text, str) else text
    noise = 1 - F.try_divide(F.length(F.translate(text, _NOISE, "")), F.length(text))
    return F.greatest(F.lit(0.1), F.coalesce(1 - 2 * noise, F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int, budget_share: float) -> DataFrame:
    """Add ``target`` to a table of sources (``source``, ``source_size``).

    Sources take the weights in code point order, null last, starting over
    when the weights run out. A target stops at ``max_epochs`` times the
    source's size; what is cut off is shared among the others by weight. That
    is one water level: target = min(cap, level * weight).
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    return (
        sizes.withColumn("place", place)
        .withColumn("weight", F.get(choices, F.col("place") % len(weights)))
        .withColumn("cap", (F.col("source_size") * max_epochs).cast("double"))
        .withColumn("left_words", F.sum("source_size").over(everything) * budget_share
                    - F.sum("cap").over(by_fill) + F.col("cap"))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_fill) + F.col("weight"))
        .withColumn("level", F.max(F.col("left_words") / F.col("left_weight")).over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "n_docs", "target")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, budget_share: float = 1.0,
        seed: int = 42, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
        quality: Column | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``doc`` (the input row as a struct, so column names never clash),
    ``size`` in words, ``source_size`` and ``target`` of its source, ``copies``
    and ``taken`` (words taken, repeats counted). A source's taken words miss
    its target by at most half a document. Draws depend on the seed, the id and
    the text only, so a rerun decides alike; rows repeated in every column
    share one draw and are taken alike. Null and empty texts have size 0 and
    null sources form a source of their own. An empty table gives an empty one.
    """
    work = Workspace(docs.sparkSession, "mixing")
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    unit = (F.shiftrightunsigned("draw", 11) + 0.5) * 2.0 ** -53
    sized = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source_col).alias("source"),
                    word_count(text_col).alias("size"), draw.alias("draw"),
                    (quality if quality is not None else plain_text_share(text_col)).alias("quality"))
        .withColumn("key", -F.log(unit) / F.col("quality"))
    )
    drawn = work.store(sized.select("source", "size", "key", "draw"), "drawn")
    totals = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = (
        source_targets(totals, weights, max_epochs, budget_share)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    )
    sources = work.store(sources, "sources").withColumnRenamed("source", "from_source")
    same = F.col("source").eqNullSafe(F.col("from_source"))
    # A key falls below d with probability d at most, so a bin this wide holds about the root of the source's rows.
    key_bin = F.floor(F.col("key") * F.sqrt("n_docs"))

    binned = drawn.join(sources.where("rest > 0"), same).withColumn("bin", key_bin)
    by_bin = Window.partitionBy("from_source").orderBy("bin")
    full_at = (
        binned.groupBy("from_source", "rest", "bin").agg(F.sum("size").alias("words"))
        .withColumn("through", F.sum("words").over(by_bin))
        .where("through >= rest and through - words < rest")
        .select(F.col("from_source").alias("cut_source"), F.col("bin").alias("cut_bin"),
                (F.col("through") - F.col("words")).alias("before"))
    )
    full_at = work.store(full_at, "cut-bins")
    in_order = Window.partitionBy("from_source").orderBy("key", "draw").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        binned.join(full_at, F.col("from_source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin")))
        .withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
        .where("middle <= rest")
        .groupBy("cut_source").agg(F.max(F.struct("key", "draw")).alias("last"))
        .select(F.col("cut_source").alias("last_source"), "last")
    )
    cuts = work.store(
        sources.join(full_at, F.col("from_source").eqNullSafe(F.col("cut_source")), "left")
        .join(last, F.col("from_source").eqNullSafe(F.col("last_source")), "left")
        .select("from_source", "source_size", "n_docs", "target", "epochs", "cut_bin", "last"), "cuts")

    chosen = (F.col("bin") < F.col("cut_bin")) | (
        (F.col("bin") == F.col("cut_bin")) & (F.struct("key", "draw") <= F.col("last")))
    return (
        sized.join(cuts, same).withColumn("bin", key_bin)
        .withColumn("copies", F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc", "size", "source_size", "target", "copies", "taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    return (mix(docs, **options).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))
