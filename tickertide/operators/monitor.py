"""Watching the data over time: post growth, load anomalies and sentiment against price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def post_growth(listing: DataFrame) -> DataFrame:
    """One row per post: how often it was listed, since when, its best rank and its growth.

    An observation is the post's first complete capture (score and comments
    present) in a run.  peak_rate is the largest change of engagement per hour
    between two successive observations; it is null for a single one.
    """
    complete = listing.where("score is not null and num_comments is not null")
    row = F.struct("fetch_seq", "fetched_at", "listing_rank", (F.col("score") + F.col("num_comments")).alias("engagement"))
    seen = complete.groupBy("id", "run_id").agg(F.min(row).alias("o")).select("id", "o.*")
    before = Window.partitionBy("id").orderBy("fetched_at", "fetch_seq")
    hours = (F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(before))) / _MICROS_PER_HOUR
    seen = seen.withColumn("hours", hours).withColumn("gain", F.col("engagement") - F.lag("engagement").over(before))
    place = F.struct("fetched_at", "fetch_seq")
    return seen.groupBy("id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("listing_rank").alias("best_rank"),
        F.min_by("engagement", place).alias("first_engagement"),
        F.max_by("engagement", place).alias("last_engagement"),
        F.max(F.when(F.col("hours") > 0, F.try_divide("gain", "hours"))).alias("peak_rate"),
    )


def raw_load_anomalies(raw: DataFrame, days: int = 14, least: int = 7, limit: float = 3.0) -> DataFrame:
    """Row count and null shares of each load day against the ``days`` calendar days before.

    A value is an anomaly if it lies more than ``limit`` standard deviations
    from the mean of at least ``least`` earlier values, or departs from values
    that were all equal.  Days without rows count as 0 rows.
    """
    columns = [c for c in raw.columns if c != "ingest_date"]
    daily = raw.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    calendar = daily.agg(F.min("ingest_date").alias("a"), F.max("ingest_date").alias("b")).where("a is not null")
    calendar = calendar.select(F.explode(F.sequence("a", "b")).alias("ingest_date"))
    one = lambda metric, column, value: F.struct(F.lit(metric).alias("metric"), F.lit(column).alias("column_name"), value.cast("double").alias("value"))
    metrics = [one("row_count", "", F.coalesce("_rows", F.lit(0)))]
    metrics += [one("null_percent", c, F.lit(100.0) * F.col(c) / F.col("_rows")) for c in columns]
    values = calendar.join(daily, "ingest_date", "left").select("ingest_date", F.inline(F.array(*metrics)))
    earlier = Window.partitionBy("metric", "column_name").orderBy("ingest_date").rowsBetween(-days, -1)
    enough = F.count("value").over(earlier) >= least
    equal = F.min("value").over(earlier) == F.max("value").over(earlier)
    scored = values.select(
        "*",
        F.when(enough, F.avg("value").over(earlier)).alias("mean"),
        F.when(enough, F.stddev_samp("value").over(earlier)).alias("stddev"),
        (enough & equal).alias("_flat"),
        F.min("value").over(earlier).alias("_usual"),
    )
    z = F.when(~F.col("_flat"), F.try_divide(F.col("value") - F.col("mean"), F.col("stddev")))
    odd = F.when(F.col("_flat"), F.col("value") != F.col("_usual")).otherwise(F.abs("z_score") > limit)
    return scored.withColumn("z_score", z).withColumn("anomaly", F.coalesce(odd, F.lit(False))).drop("_flat", "_usual")


def engagement_drift(raw: DataFrame, days: int = 14, columns: Sequence[str] = ("ups", "num_comments", "engagement")) -> DataFrame:
    """How far each load day's values are distributed unlike those of the ``days`` calendar days before.

    distance is the largest gap between the two cumulative shares, from 0 (equal
    distributions) to 1 (no overlap); it is null if either side has no values.
    Equal values are counted first, so that a window holds each number of
    votes or comments once, however many rows there are.
    """
    loads = raw.select("ingest_date").distinct()
    one = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
    values = raw.select("ingest_date", F.inline(F.array(*map(one, columns)))).where("value is not null")
    values = values.groupBy("ingest_date", "column_name", "value").count()
    # Every value counts for its own day and for the baseline of the days after it.
    after = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("after")
    shown = values.select(F.col("ingest_date").alias("_from"), "column_name", "value", "count", after)
    shown = shown.withColumn("ingest_date", F.date_add("_from", F.col("after"))).join(loads, "ingest_date", "left_semi")
    sides = [F.sum(F.when(F.col("after") == 0, F.col("count")).otherwise(0)), F.sum(F.when(F.col("after") > 0, F.col("count")).otherwise(0))]
    both = shown.groupBy("ingest_date", "column_name", "value").agg(sides[0].alias("day"), sides[1].alias("baseline"))
    group = Window.partitionBy("ingest_date", "column_name")
    so_far = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: F.try_divide(F.sum(c).over(so_far), F.sum(c).over(group))
    gaps = both.withColumn("gap", F.abs(share("day") - share("baseline")))
    found = gaps.groupBy("ingest_date", "column_name").agg(
        F.sum("day").alias("day_values"), F.sum("baseline").alias("baseline_values"), F.max("gap").alias("distance")
    )
    every = loads.select("ingest_date", F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return every.join(found, ["ingest_date", "column_name"], "left").na.fill(0, ["day_values", "baseline_values"])


def sentiment_leads_price(daily: DataFrame, prices: DataFrame, most: int = 7) -> DataFrame:
    """Correlation of daily sentiment with the price change ``lag`` days later, for each lag up to ``most``.

    ``daily`` has date and avg_sentiment.  A price change needs the closes of two
    successive calendar days.  A positive lag means that sentiment comes first.
    """
    previous = prices.select(F.date_add("date", 1).alias("date"), F.col("close").alias("previous"))
    change = F.try_divide("close", "previous") - 1
    changes = prices.join(previous, "date").select(F.col("date").alias("day"), change.alias("change")).where("change is not null")
    lags = daily.sparkSession.range(-most, most + 1).select(F.col("id").cast("int").alias("lag"))
    moved = daily.where("avg_sentiment is not null").select("avg_sentiment", "date", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag"))
    pairs = moved.join(changes, F.date_add("date", F.col("lag")) == F.col("day"))
    varied = (F.count(F.lit(1)) >= 3) & (F.min("avg_sentiment") < F.max("avg_sentiment")) & (F.min("change") < F.max("change"))
    found = pairs.groupBy("lag").agg(F.count(F.lit(1)).alias("pairs"), F.when(varied, F.corr("avg_sentiment", "change")).alias("correlation"))
    return lags.join(found, "lag", "left").select("lag", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation")


def model_sentiment(posts: DataFrame, weights: DataFrame) -> DataFrame:
    """The label a linear text model gives each staged post, with the score of every label.

    ``weights`` has a row per term (a lower-case word, two successive words, or
    '' for the bias) with thousandths for each label.  Each occurrence of a
    term counts.  Ties go to NEUTRAL, then POSITIVE.
    """
    text = F.lower(F.concat_ws(" ", "title", "selftext"))
    words = posts.select("reddit_id", F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}']+"), F.lit(0)).alias("words"))
    pairs = F.transform("words", lambda w, k: F.concat(w, F.lit(" "), F.get("words", k + 1)))
    terms = words.select("reddit_id", F.explode(F.concat("words", F.array_compact(pairs), F.array(F.lit("")))).alias("term"))
    labels = ("neutral", "positive", "negative")
    # The bias is a term of every post, so no post is lost.
    sums = [(F.coalesce(F.sum(c), F.lit(0)) / 1000).alias(c) for c in labels]
    scored = terms.join(weights, "term", "left").groupBy("reddit_id").agg(*sums)
    best = F.greatest(*labels)
    label = F.coalesce(*[F.when(F.col(c) == best, F.lit(c.upper())) for c in labels])
    return scored.select("reddit_id", label.alias("sentiment_label"), "negative", "neutral", "positive")
