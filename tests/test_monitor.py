import datetime as dt

import pytest

from fixtures import raw_df
from tickertide.operators import monitor as op
from tickertide.operators import reports
from tickertide.operators.entities import company_mentions, recognise_names
from tickertide.operators.models import stg_posts

D = dt.date(2024, 1, 1)


def _day(n):
    return D + dt.timedelta(days=n)


def test_load_anomalies_against_the_two_weeks_before(spark):
    counts = [4, 5, 4, 5, 4, 5, 4, 5, 40, 0, 4]
    rows = [("p", "s", None if n == 10 else "t", "", 1, 0, 1, 0.0, _day(n)) for n, count in enumerate(counts) for _ in range(count)]
    got = {(r.ingest_date, r.metric, r.column_name): r for r in op.raw_load_anomalies(raw_df(spark, rows)).collect()}
    assert len(got) == len(counts) * 9
    volume = [got[_day(n), "row_count", ""] for n in range(len(counts))]
    assert [r.value for r in volume] == counts and [r.anomaly for r in volume] == [n == 8 for n in range(len(counts))]
    assert volume[6].mean is None and volume[7].mean == pytest.approx(31 / 7)
    titles = [got[_day(n), "null_percent", "title"] for n in range(len(counts))]
    assert titles[9].value is None and not titles[9].anomaly
    assert titles[10].value == 100 and titles[10].z_score is None and titles[10].anomaly


def test_sentiment_one_day_ahead_of_the_price(spark):
    moods = [0.5, -0.2, 0.1, 0.9, -0.6, 0.3]
    daily = spark.createDataFrame([(_day(n), m) for n, m in enumerate(moods)], "date date, avg_sentiment double")
    closes = [100.0, 100.0]
    for mood in moods:
        closes.append(closes[-1] * (1 + mood / 10))
    # The change of day n + 1 follows the mood of day n.
    prices = spark.createDataFrame([(_day(n - 1), c) for n, c in enumerate(closes)], "date date, close double")
    got = {r.lag: r for r in op.sentiment_leads_price(daily, prices).collect()}
    assert sorted(got) == list(range(-7, 8))
    assert got[1].pairs == 6 and got[1].correlation == pytest.approx(1)
    assert (got[-7].pairs, got[-7].correlation) == (0, None) and got[0].pairs == 6 and got[0].correlation < 0.9


def test_model_sentiment_adds_words_and_pairs(spark):
    posts = spark.createDataFrame([("a", "Good day", None), ("b", "Not good", ""), (None, None, None)], "reddit_id string, title string, selftext string")
    weights = spark.createDataFrame([("", 0, 100, 0), ("good", 0, 0, 900), ("not good", 2000, 0, 0)], "term string, negative long, neutral long, positive long")
    got = {r.reddit_id: (r.sentiment_label, r.negative, r.positive) for r in op.model_sentiment(posts, weights).collect()}
    assert got == {"a": ("POSITIVE", 0, 0.9), "b": ("NEGATIVE", 2, 0.9), None: ("NEUTRAL", 0, 0)}


def test_names_are_told_from_ordinary_words(spark):
    # Symbols, companies and weights are made up.
    symbols = spark.createDataFrame([("IT", "Paper"), ("ARC", "Nyx & Sons"), ("ARC.B", "Nyx & Sons"), ("HND", "Paper Hands")], "symbol string, company string")
    weights = spark.createDataFrame(
        [("bias", -500), ("form:upper", 900), ("form:lower", -900), ("before:$", 3000), ("word:nyx sons", 800), ("word:paper hands", -2000)],
        "feature string, weight long",
    )
    texts = [("a", "it fell, IT rose", "$it"), ("b", "Nyx & Sons beats ARC.B", None), ("c", "PAPER HANDS", ""), (None, None, None)]
    posts = spark.createDataFrame([(i, D, t, b) for i, t, b in texts], "reddit_id string, created_date date, title string, selftext string")
    got = sorted((r.reddit_id, r.position, r.mention, r.symbol, r.score) for r in recognise_names(posts, symbols, weights).collect())
    assert got == [("a", 3, "IT", "IT", 0.4), ("a", 6, "it", "IT", 1.6), ("b", 1, "Nyx Sons", "ARC", 0.3), ("b", 4, "ARC B", "ARC.B", 0.4)]


def test_drift_between_equal_shifted_and_missing_distributions(spark):
    ups = {0: [1, 2, 3, 4], 1: [1, 2, 3, 4], 3: [9, 9], 20: [1], 21: [None]}
    rows = [("p", "s", "t", "", n, 0, None if n is None else n + 5, 0.0, _day(day)) for day, values in ups.items() for n in values]
    for times in (1, 3):
        found = op.engagement_drift(raw_df(spark, rows * times)).collect()
        got = {(r.ingest_date, r.column_name): (r.day_values, r.baseline_values, r.distance) for r in found}
        for column in ("ups", "engagement"):
            assert [got[_day(day), column] for day in ups] == [
                (4 * times, 0, None),
                (4 * times, 4 * times, 0.0),
                (2 * times, 8 * times, 1.0),
                (times, 0, None),
                (0, times, None),
            ]
        assert got[_day(21), "num_comments"] == (times, times, 0.0)


def test_a_surge_beside_a_day_on_which_less_was_collected(spark):
    counts = {("GME", 0): 10, ("AMC", 0): 10, ("GME", 5): 9, ("AMC", 5): 1, ("NEW", 5): 10, ("GME", 40): 1}
    mart = spark.createDataFrame([(t, _day(n), m) for (t, n), m in counts.items()] + [("GME", None, 5)], "ticker string, date date, mentions long")
    got = {(r.ticker, r.date): (r.expected, r.surge) for r in reports.mention_surges(mart).collect()}
    assert len(got) == 6 and got["GME", _day(0)] == got["GME", _day(40)] == (None, None)
    assert got["GME", _day(5)] == (10.0, pytest.approx(10 / 11)) and got["NEW", _day(5)] == (0.0, 11.0)


def test_symbols_named_together_in_a_range_of_days(spark):
    texts = {"a": "GME and AMC, GME", "b": "gme amc BRK.B", "c": "GME", "d": "none"}
    rows = [(i, "s", text, "", 1, 0, 1, 86400.0 * n, D) for n, (i, text) in enumerate(texts.items())]
    symbols = spark.createDataFrame([("GME", "G"), ("AMC", "A"), ("BRK.B", "B")], "symbol string, company string")
    posts = stg_posts(raw_df(spark, rows))
    assert [tuple(r) for r in reports.symbol_comentions(posts, symbols).collect()] == [("AMC", "GME", 2, 2, 3, 4 * 2 / 6)]
    later = reports.symbol_comentions(posts, symbols, dt.date(1970, 1, 2), dt.date(1970, 1, 3))
    assert [tuple(r) for r in later.collect()] == [("AMC", "GME", 1, 1, 2, 1.0)]


def test_companies_with_all_their_symbols(spark):
    # Posts, symbols and labels are made up.
    posts = spark.createDataFrame([("a", D, 5), ("b", D, None), (None, D, 2)], "reddit_id string, created_date date, engagement long")
    names = [("a", "ARC", "Nyx"), ("a", "ARC.B", "Nyx"), ("b", "ARC", "Nyx"), (None, "HND", "Hands")]
    names = spark.createDataFrame(names, "reddit_id string, symbol string, company string")
    moods = spark.createDataFrame([("a", "POSITIVE"), ("b", "NEUTRAL"), (None, "NEGATIVE")], "reddit_id string, sentiment_label string")
    got = sorted(tuple(r) for r in company_mentions(posts, names, moods).collect())
    assert got == [("Hands", D, ["HND"], 1, 1, -1.0, 2), ("Nyx", D, ["ARC", "ARC.B"], 2, 3, 0.5, 5)]
