"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source's documents line up in a shuffled order, up to ``repeats`` times in
a row.  A document's virtual finish time is the number of words its source has
served by then, divided by the source's weight.  All documents are sorted by
that time and the queue is cut where the words served reach the budget, so
sources advance in proportion to their weights until they run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.running import hash_range, range_count, running_total
from tickertide.llm.work import cut

REPEATS = 3


def cycling_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3 ... by the source's rank from 0."""
    return (rank % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight=cycling_weight, repeats: int = REPEATS) -> DataFrame:
    """Per source: source_size, weight and target, the words it should contribute.

    ``sizes`` has source and size.  Sources rank by code point with null last.
    They share the sum of all sizes by weight; a share stops at ``repeats``
    times the source's size and the excess is shared again.  One row per
    source passes through the windows, never a document.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("weight", weight(F.row_number().over(by_name) - 1))
    # Sources fill up in the order of the virtual time at which they run out.
    sources = sources.withColumn("_full_at", repeats * F.col("source_size") / F.col("weight"))
    filled = Window.orderBy("_full_at").rangeBetween(Window.unboundedPreceding, 0)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (
        sources.withColumn("_budget", F.sum("source_size").over(everything))
        .withColumn("_open", F.sum("weight").over(everything) - F.sum("weight").over(filled))
        .withColumn("_spent", repeats * F.sum("source_size").over(filled))
        .withColumn("_is_full", F.col("_spent") + F.col("_open") * F.col("_full_at") <= F.col("_budget"))
        .withColumn("_left", F.col("_budget") - F.sum(F.when(F.col("_is_full"), repeats * F.col("source_size")).otherwise(0)).over(everything))
        .withColumn("_sharing", F.sum(F.when(F.col("_is_full"), 0.0).otherwise(F.col("weight"))).over(everything))
    )
    target = F.when(F.col("_is_full"), (repeats * F.col("source_size")).cast("double")).otherwise(F.col("_left") * F.col("weight") / F.col("_sharing"))
    return sources.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(docs: DataFrame, weight=cycling_weight, repeats: int = REPEATS) -> DataFrame:
    """Add source_size, target and ``copies``: how often the mix takes each document.

    ``docs`` needs doc_id, source and size (words).  ``copies`` is from 0 to
    ``repeats``; the words taken of each source come within a document's
    length of its target.  A document without words is taken once and costs
    nothing.  The shuffled order follows from doc_id alone, so reruns agree,
    and rows that share an id are taken together.

    Only ids, sources and sizes are shuffled.  What comes out of the queue is
    one line per source: the pass and the place in it at which the mix stops.
    """
    sizes = cut(docs.select("doc_id", "source", F.col("size").cast("long").alias("size")), "mix-sizes")
    targets = cut(source_targets(sizes, weight, repeats), "mix-targets")
    budget = sizes.agg(F.count("*").alias("rows"), F.sum("size").alias("words")).first()
    horizon = targets.agg(F.max(F.col("target") / F.col("weight"))).first()[0] or 1.0
    ranges = range_count(sizes, budget["rows"])
    queued = sizes.withColumn("turn", _turn()).withColumn("range", hash_range(F.col("turn"), ranges))
    served = running_total(queued, ["source"], "range", ["turn", "doc_id", "size"], "size", "served")
    about = targets.withColumnRenamed("source", "of_source")
    served = served.join(about, F.col("source").eqNullSafe(F.col("of_source")))
    copies = served.select("source", "turn", "size", "source_size", "weight", "served", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("pass"))
    copies = copies.withColumn("finish", (F.col("pass") * F.col("source_size") + F.col("served")) / F.col("weight"))
    copies = copies.withColumn("range", F.floor(F.col("finish") * ranges / horizon).cast("long"))
    taken = running_total(copies, [], "range", ["finish", "source", "pass", "turn"], "size", "total").where(F.col("total") <= (budget["words"] or 0))
    last = taken.groupBy("source").agg(F.max(F.struct("pass", "turn")).alias("last")).withColumnRenamed("source", "of_source")
    ends = about.join(last, about["of_source"].eqNullSafe(last["of_source"]), "left").select(about["*"], "last")
    ends = ends.select("of_source", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), F.col("last").alias("_last"))
    ends = cut(ends, "mix-ends")
    count = F.col("_last")["pass"] + F.when(_turn() <= F.col("_last")["turn"], 1).otherwise(0)
    copies = F.when(F.coalesce(F.col("size"), F.lit(0)) == 0, 1).otherwise(F.coalesce(count, F.lit(0))).cast("int")
    mixed = docs.drop("source_size", "target", "copies").join(ends, F.col("source").eqNullSafe(F.col("of_source")), "left")
    return mixed.withColumns({"source_size": F.col("_source_size"), "target": F.col("_target"), "copies": copies}).drop("of_source", "_source_size", "_target", "_last")


def _turn() -> Column:
    return F.xxhash64(F.lit("mix"), F.col("doc_id"))
