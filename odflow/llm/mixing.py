"""Mixing sources to target weights, by weighted sampling without replacement.

Sources share a total number of words by weight, each up to a number of full
passes over its documents. A source first gives its complete passes. The rest
of its target is an Efraimidis-Spirakis sample: each document draws an
exponential key, divided by its quality weight, and documents are taken in
order of their keys until their words reach the budget.

No source is ever sorted as a whole. Words are summed per source and slice of
the key range; only the slice in which the budget ends is looked at key by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from odflow.llm.tables import broadcast_up_to, stored

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
BROADCAST_ROWS = 500_000


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def legibility(text: str | Column) -> Column:
    """Quality weight from 0.05 to 1: high where few characters are marks such as ``#``, ``$`` or ``|``."""
    kept = F.try_divide(F.length(F.regexp_replace(text, r"[#$%&*|<>{}\\^~]+", "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(kept, F.lit(4.0)), F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with ``target``.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share ``share`` times all words. A target stops at ``most`` times its
    source's size, and what is left over goes to the other sources by weight.
    Sources are sorted by the level at which they stop; the level that uses up
    the total follows from running sums over that order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    by_stop = Window.orderBy("stop", F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("cap").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("stop", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * share - stopped) / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    quality: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all counted in words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; columns named like the
    new ones are replaced. ``quality`` is a positive weight (default:
    :func:`legibility`); better documents are more often among those taken once
    more. A document gives at most ``most`` times its words (rounded up to
    whole passes), and only whole texts. Where a budget ends, the document that
    fills what is left of it best is taken, unless the source is nearer to its
    target without it. Rows that repeat a doc_id
    draw one key and are taken or left together. Keys depend on doc_id and
    ``seed`` alone: a rerun takes the same words. Null sources are one source,
    and texts without words give nothing. An empty table stays empty.
    """
    new = ["size", "source_size", "target", "taken"]
    docs = docs.drop(*new)
    size = word_count("text")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = -F.ln(uniform) / (legibility("text") if quality is None else quality)
    part = F.least(F.floor((1 - F.exp(-F.col("key"))) * SLICES), F.lit(SLICES - 1))

    measured = stored(docs.select("source", key.alias("key"), size.alias("size")), "measured").withColumn("part", part)
    parts = stored(measured.groupBy("source", "part").agg(F.sum("size").alias("words")), "parts")
    sizes = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    plan = source_targets(sizes, weights, share, most).withColumn("passes", passes)
    plan = plan.withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
    plan = broadcast_up_to(stored(plan, "targets"), BROADCAST_ROWS)

    def end(steps: DataFrame, step: str, budget: str) -> DataFrame:
        """The step of each source at which its budget ends, with the words before it."""
        before = F.sum("words").over(Window.partitionBy("source").orderBy(step)) - F.col("words")
        return steps.withColumn("before", before).where(f"words > 0 AND before <= {budget} AND {budget} < before + words")

    same = lambda other: F.col("d.source").eqNullSafe(F.col(f"{other}.source"))
    cut = end(parts.alias("d").join(plan.alias("p"), same("p")).select("d.*", "budget"), "part", "budget")
    cut = cut.select("source", F.col("part").alias("cut"), (F.col("budget") - F.col("before")).alias("rest"))
    cut = broadcast_up_to(stored(cut, "cuts"), BROADCAST_ROWS)
    keys = measured.alias("d").join(cut.alias("c"), same("c") & (F.col("part") == F.col("cut")))
    keys = keys.groupBy("d.source", "key").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    last = end(keys, "key", "rest").select("source", F.col("key").alias("last_key"), (F.col("rest") - F.col("before")).alias("gap"))
    last = broadcast_up_to(stored(last, "last"), BROADCAST_ROWS)

    # Of the documents from there on, the one whose words fill the gap best comes last, if it brings the source nearer to its target.
    later = measured.alias("d").join(last.alias("l"), same("l") & (F.col("key") >= F.col("last_key")) & (F.col("size") > 0))
    best = F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "key"))["key"].alias("final_key")
    final = later.groupBy("d.source").agg(best, F.max("last_key").alias("last_key"), F.max("gap").alias("gap"))
    final = broadcast_up_to(stored(final, "final"), BROADCAST_ROWS)
    rows = measured.alias("d").join(final.alias("f"), same("f") & (F.col("key") == F.col("final_key")))
    fill = rows.groupBy("d.source", "last_key", "final_key", "gap").agg(F.sum("size").alias("words"))
    fill = fill.select("source", "last_key", F.when(F.abs(F.col("words") - F.col("gap")) < F.col("gap"), F.col("final_key")).alias("final_key"))
    fill = broadcast_up_to(stored(fill, "fill"), BROADCAST_ROWS)
    plan = plan.alias("d").join(fill.alias("l"), same("l"), "left").select("d.*", "last_key", "final_key")

    once_more = (F.col("d._key") < F.col("p.last_key")) | (F.col("d._key") == F.col("p.final_key"))
    passes = F.col("p.passes") + F.when(once_more, 1).otherwise(0)
    return (
        docs.withColumns({"size": size, "_key": key})
        .alias("d")
        .join(broadcast_up_to(plan, BROADCAST_ROWS).alias("p"), same("p"))
        .select("d.*", "p.source_size", "p.target", (passes * F.col("d.size")).cast("long").alias("taken"))
        .drop("_key")
    )


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mixture` takes it, with its columns as they are."""
    taken = mixture(docs.withColumn("_doc", F.struct("*")), **settings).where("taken > 0")
    copies = F.array_repeat(F.lit(True), F.try_divide("taken", "size").cast("int"))
    return taken.select("_doc", F.explode(copies)).select(*[F.col("_doc")[c].alias(c) for c in docs.columns])
