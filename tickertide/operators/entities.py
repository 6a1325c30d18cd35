"""Names of listed symbols and companies in post texts, told from ordinary words by a linear model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A name is a run of such words; punctuation between them does not count.  "$" is kept as a clue before a name.
_WORDS = r"[\p{L}\p{N}]+|\$"


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0))


def known_names(symbols: DataFrame) -> DataFrame:
    """Each symbol and company name once, as lower-case ``words``, with the shortest symbol that has it."""
    named = symbols.select("symbol", "company", F.explode(F.array("symbol", "company")).alias("name"))
    named = named.withColumn("words", F.filter(_words(F.lower("name")), lambda w: w != "$")).where(F.size("words") > 0)
    best = F.min(F.struct(F.length("symbol"), "symbol", "company")).alias("listed")
    return named.groupBy("words").agg(best).select("words", "listed.symbol", "listed.company")


def recognise_names(posts: DataFrame, symbols: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per mention of a listed symbol or company in the staged posts.

    A candidate is a run of words equal to a known name, ignoring case; one inside
    a longer candidate is left out.  The model adds the ``weight`` (in
    thousandths) of each feature: the bias, the word itself, the words before and
    after it, and its form in capitals.  A positive sum is a mention.  ``position``
    is the number of the name's first word in title and body.
    """
    names = known_names(symbols).withColumn("first", F.get("words", F.lit(0)))
    longest = names.agg(F.coalesce(F.max(F.size("words")), F.lit(1))).scalar()
    texts = posts.select("reddit_id", "created_date", _words(F.concat_ws(" ", "title", "selftext")).alias("text"), longest.alias("longest"))
    # Each place carries the words around it only, never the whole text.
    place = lambda w, i: F.struct((i + 1).alias("position"), F.get("text", i - 1).alias("before"), F.slice("text", i + 1, F.col("longest") + 1).alias("next"))
    places = texts.select("reddit_id", "created_date", F.inline(F.transform("text", place)))
    found = places.join(names, F.lower(F.get("next", F.lit(0))) == F.col("first"))
    found = found.withColumn("said", F.slice("next", F.lit(1), F.size("words"))).where(F.transform("said", F.lower) == F.col("words"))

    end = F.col("position") + F.size("words")
    earlier = Window.partitionBy("reddit_id").orderBy("position", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("end", end).withColumn("covered", F.max("end").over(earlier)).where("covered is null or covered < end")

    mention = F.array_join("said", " ")
    form = F.when(mention == F.upper(mention), "upper").when(mention == F.lower(mention), "lower").otherwise("mixed")
    around = lambda word: F.coalesce(F.lower(word), F.lit("<none>"))
    features = F.array(
        F.lit("bias"),
        F.concat(F.lit("word:"), F.array_join("words", " ")),
        F.concat(F.lit("before:"), around(F.col("before"))),
        F.concat(F.lit("after:"), around(F.get("next", F.size("words")))),
        F.concat(F.lit("form:"), form),
    )
    columns = ["reddit_id", "created_date", "position", "mention", "symbol", "company"]
    clues = found.withColumn("mention", mention).select(*columns, F.explode(features).alias("feature"))
    scored = clues.join(weights, "feature", "left").groupBy(*columns).agg((F.coalesce(F.sum("weight"), F.lit(0)) / 1000).alias("score"))
    return scored.where("score > 0")


def company_mentions(posts: DataFrame, names: DataFrame, moods: DataFrame) -> DataFrame:
    """Daily mart of companies: posts that name one, mentions, sentiment and engagement.

    ``names`` holds the recognised mentions of the staged ``posts`` and ``moods``
    their sentiment labels.  All symbols of a company count together.  A post
    counts once in posts, avg_sentiment and total_engagement, however often it
    names the company.
    """
    per_post = names.groupBy("company", "reddit_id").agg(F.count(F.lit(1)).alias("mentions"), F.collect_set("symbol").alias("symbols"))
    score = F.when(F.col("sentiment_label") == "POSITIVE", 1.0).when(F.col("sentiment_label") == "NEGATIVE", -1.0).otherwise(0.0)
    facts = posts.select(F.col("reddit_id").alias("_post"), F.col("created_date").alias("date"), "engagement")
    moods = moods.select(F.col("reddit_id").alias("_mood"), score.alias("score"))
    # The post without an id is one post, so nulls meet here.
    joined = per_post.join(facts, F.col("reddit_id").eqNullSafe(F.col("_post"))).join(moods, F.col("reddit_id").eqNullSafe(F.col("_mood")))
    return joined.groupBy("company", "date").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("symbols")))).alias("symbols"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("mentions").alias("mentions"),
        F.avg("score").alias("avg_sentiment"),
        F.sum("engagement").alias("total_engagement"),
    )
