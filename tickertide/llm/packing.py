"""Batches of documents of similar length, with as little padding as possible.

A global histogram of lengths goes through a dynamic programme that chooses
the bucket boundaries with the least total padding.  Inside each bucket,
documents in shuffled order fill batches that hold as many padded sequences as
the token budget allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.running import hash_range, range_count, running_total

# Lengths up to this one are told apart exactly; longer ones to one part in half of it.
_EXACT = 4096


def length_cell(length: Column) -> Column:
    """The length rounded up to 12 significant bits, and to 1 at least.

    The histogram stays within a few thousand cells for each factor of two, at
    any corpus size, and no length is cut off.
    """
    length = F.greatest(length, F.lit(1)).cast("long")
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(length.cast("double"))) - 11, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The ``buckets`` upper lengths that pad ``counts`` sequences of the sorted ``lengths`` least.

    Exact.  With the last boundary at ``lengths[j]``, the padded total is the
    least over i of ``total[i] + lengths[j] * (sequences after i up to j)``.
    These are lines in ``lengths[j]`` with falling slopes, so their lower hull
    is walked once for each number of buckets.
    """
    size = len(lengths)
    if not size:
        return []
    seen = [0]
    for count in counts:
        seen.append(seen[-1] + count)
    total = [0] + [lengths[j] * seen[j + 1] for j in range(size)]
    choices = []
    for _ in range(1, min(buckets, size)):
        hull: list[int] = []
        at, following, choice = 0, [0] * (size + 1), [0] * (size + 1)
        for j in range(1, size + 1):
            i = j - 1
            # Line i: height total[i], slope -seen[i].  Drop the last line while the new one hides it.
            while len(hull) > 1:
                a, b = hull[-2], hull[-1]
                if (total[i] - total[a]) * (seen[b] - seen[a]) <= (total[b] - total[a]) * (seen[i] - seen[a]):
                    hull.pop()
                else:
                    break
            hull.append(i)
            at = min(at, len(hull) - 1)
            length = lengths[j - 1]
            while at + 1 < len(hull) and total[hull[at + 1]] - length * seen[hull[at + 1]] <= total[hull[at]] - length * seen[hull[at]]:
                at += 1
            choice[j] = hull[at]
            following[j] = total[hull[at]] + length * (seen[j] - seen[hull[at]])
        choices.append(choice)
        total = following
    boundaries, j = [], size
    for choice in reversed(choices):
        boundaries.append(lengths[j - 1])
        j = choice[j]
    if j:
        boundaries.append(lengths[j - 1])
    return sorted(boundaries)


def pack_documents(docs: DataFrame, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Add padded_length, batch and place: the sequence length, batch number and row in the batch.

    ``docs`` needs doc_id and n_tokens; every row gets exactly one place.  A
    batch is named by (padded_length, batch) and holds at most ``batch_tokens``
    padded tokens; a document longer than that has a batch to itself.  Only the
    last batch of a bucket may have room left.  Null, zero and negative lengths
    count as 1.  Batches are shuffled by doc_id, so reruns agree.
    """
    cells = docs.groupBy(length_cell(F.coalesce(F.col("n_tokens"), F.lit(0))).alias("length")).count().orderBy("length").collect()
    boundaries = best_boundaries([r["length"] for r in cells], [r["count"] for r in cells], buckets)
    ranges = range_count(docs, sum(r["count"] for r in cells))
    length = length_cell(F.coalesce(F.col("n_tokens"), F.lit(0)))
    bucket = F.coalesce(*[F.when(length <= b, F.lit(b)) for b in boundaries], F.lit(None).cast("long")).cast("long")
    placed = docs.withColumns({"padded_length": bucket, "_turn": F.xxhash64(F.lit("pack"), "doc_id"), "_one": F.lit(1)})
    placed = placed.withColumn("_range", hash_range(F.col("_turn"), ranges))
    placed = running_total(placed, ["padded_length"], "_range", ["_turn", "doc_id", "n_tokens"], "_one", "_number")
    rows = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    number = F.col("_number") - 1
    placed = placed.withColumns({"batch": F.floor(number / rows).cast("long"), "place": (number % rows).cast("int")})
    return placed.drop("_turn", "_one", "_range", "_number")
