import datetime as dt

from fixtures import raw_df
from tickertide.operators.history import mart_history
from tickertide.operators.models import stock_mentions

LOADS = [dt.date(2024, 1, n) for n in range(1, 6)]
DAY, NEXT = dt.date(1970, 1, 2), dt.date(1970, 1, 3)

# Each post: id, community, title, body, votes, comments, engagement, creation time, load day.
ROWS = [
    ("a", "s", "GME buy", "", 1, 0, 1, 86400.0, LOADS[0]),
    ("a", "s", "GME buy", "", 1, 0, 1, 86400.0, LOADS[0]),
    ("a", "s", "GME buy", "", 5, 0, 5, 86400.0, LOADS[1]),
    ("a", "s", "GME buy", "", 2, 0, 2, 86400.0, LOADS[2]),
    ("a", "s", "GME", "", 9, 0, None, 172800.0, LOADS[3]),
    ("b", "s", "GME", "", 4, 0, 4, 86400.0, LOADS[4]),
    (None, None, "GME", None, None, None, None, None, LOADS[4]),
]


def _states(spark, rows):
    return sorted((tuple(r) for r in mart_history(raw_df(spark, rows)).where("ticker = 'GME'").collect()), key=str)


def test_states_change_vanish_and_return(spark):
    want = [
        ("GME", DAY, LOADS[0], 1, 1.0, 1),
        ("GME", DAY, LOADS[1], 1, 1.0, 5),
        ("GME", DAY, LOADS[3], 0, None, None),
        ("GME", DAY, LOADS[4], 1, 0.0, 4),
        ("GME", NEXT, LOADS[3], 1, 0.0, None),
        ("GME", None, LOADS[4], 1, 0.0, None),
    ]
    assert _states(spark, ROWS) == sorted(want, key=str)


def test_later_loads_leave_earlier_states_and_end_in_the_mart(spark):
    everything = _states(spark, ROWS)
    for day in LOADS:
        known = [r for r in ROWS if r[8] <= day]
        states = _states(spark, known)
        assert states == [s for s in everything if s[2] <= day]
        latest = {s[:2]: s[3:] for s in sorted(states, key=lambda s: s[2])}
        mart = {tuple(r)[:2]: tuple(r)[2:] for r in stock_mentions(raw_df(spark, known)).where("ticker = 'GME'").collect()}
        assert {k: v for k, v in latest.items() if v[0]} == mart


def test_no_rows(spark):
    assert _states(spark, []) == []
