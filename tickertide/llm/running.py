"""Running totals inside groups of any size.

A group is cut into ranges of its order.  The ranges' sums are few and are
added up first; each range then adds up its own rows.  No task needs a whole
group, so one that holds a third of all rows is spread like the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_RANGE = 20_000


def range_count(df: DataFrame, rows: int) -> int:
    """Ranges for ``rows`` rows: several for each shuffle partition, and more once these would grow long."""
    return max(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // _ROWS_PER_RANGE))


def hash_range(hashed: Column, ranges: int) -> Column:
    """The range of a 64-bit hash among ``ranges`` equal ones, in the order of the hash."""
    return F.floor((F.shiftright(hashed, 32) + F.lit(1 << 31)) * F.lit(ranges) / F.lit(1 << 32)).cast("long")


def running_total(df: DataFrame, groups: list[str], range_column: str, order: list[str], size: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows of the group up to and with this one.

    Rows are ordered by ``range_column``, then by ``order``.  Null group keys
    form a group like any other.
    """
    before = Window.partitionBy(*groups).orderBy(range_column).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*groups, range_column).agg(F.sum(size).alias("_sum"))
    # One struct as the key: it matches nulls, and the window and the join can share one shuffle.
    key = F.struct(*groups, range_column)
    sums = sums.select(key.alias("_key"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = df.withColumn("_key", key).withColumn("_within", F.sum(size).over(within)).join(sums, "_key", "left")
    return summed.withColumn(name, F.col("_before") + F.col("_within")).drop("_key", "_within", "_before")
