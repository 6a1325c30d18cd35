"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.session import shared_dir


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy text work when the input is under-partitioned.

    A large scan already has at least as many partitions as cores and is
    returned unchanged; a small table stored as one file would otherwise be
    parsed by a single task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) leave the plan as it is.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the position of each row in its group by ``order``, from 1, whatever the group's size.

    Rows are dealt into successive ranges of the whole order.  Each range numbers
    its own rows; what a group has in earlier ranges is added to them.  The
    ranges are written down first, because Spark draws their borders by sampling.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    place = [*groups, "_range"]
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranged.groupBy(*place).count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy(*place).orderBy(*order))
    return ranged.withColumn("_within", within).join(earlier, place).withColumn(name, F.col("_before") + F.col("_within")).select(*df.columns, name)
