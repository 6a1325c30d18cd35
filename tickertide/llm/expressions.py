"""Column expressions over whole texts, made of Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def text_of(column: str) -> Column:
    """A text column with nulls read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums, maxima and the like over an array of whole numbers.

    Each step combines every value with the one twice as far back as before,
    so n values take log2(n) passes instead of one pass for each value.
    """

    def over(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(array) + 1.0)).cast("int"))
        return F.aggregate(
            steps,
            array,
            lambda done, step: F.transform(
                done, lambda x, k: F.coalesce(combine(x, F.get(done, k - F.pow(F.lit(2.0), step).cast("int"))), x)
            ),
        )

    return let(values, over)
