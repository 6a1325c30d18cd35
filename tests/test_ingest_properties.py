"""The ingest selection and manifest rules against a plain Python version."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from fixtures import listing_df
from tickertide import schemas
from tickertide.plans.ingest import batch_records, new_records

UTC = dt.timezone.utc
COMMUNITIES = ["stocks", "TickerPit"]
BASE = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)

# Made-up captured rows: few ids, runs and hours so that repeats and collisions are common.
row = st.tuples(
    st.sampled_from(["a", "b", "c", "A"]),
    st.sampled_from(["stocks", "STOCKS", "tickerpit", "other", "Stocks "]),
    st.one_of(st.none(), st.integers(-5, 5)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.booleans()),
    st.integers(1, 3),
    st.integers(0, 100),
    st.integers(1, 60),
)
manifest_line = st.tuples(st.sampled_from(["10", "11"]), st.sampled_from(["a", " b", "c\t", "", "A"]))


def brute(rows, manifest):
    allowed = {c.lower() for c in COMMUNITIES}
    kept = []
    for i, (pid, sub, score, comments, pinned, run, minute, rank) in enumerate(rows):
        eng = (score or 0) + (comments or 0)
        if sub.lower() in allowed and rank <= 50 and eng >= 0 and not pinned:
            kept.append((run, i, pid, BASE + dt.timedelta(minutes=minute)))
    first = {}
    for run, seq, pid, at in kept:
        if (run, pid) not in first or seq < first[(run, pid)][0]:
            first[(run, pid)] = (seq, at)
    seen = {(h, line.strip()) for h, line in manifest if line.strip()}
    landed = {}
    for (run, pid), (seq, at) in first.items():
        hour = f"{at.hour:02d}"
        if (hour, pid) in seen:
            continue
        if (hour, pid) not in landed or seq < landed[(hour, pid)]:
            landed[(hour, pid)] = seq
    return sorted((h, pid, seq) for (h, pid), seq in landed.items())


@settings(max_examples=10, deadline=None)
@given(st.lists(row, max_size=25), st.lists(manifest_line, max_size=6))
def test_ingest_rules_match_python(spark, rows, manifest):
    data = [
        (pid, sub, "t", None, score, comments, pinned, "/p", 1704067200.0, run, BASE + dt.timedelta(minutes=minute), i, rank)
        for i, (pid, sub, score, comments, pinned, run, minute, rank) in enumerate(rows)
    ]
    lines = spark.createDataFrame([(dt.date(2024, 1, 1), h, line) for h, line in manifest], schemas.MANIFEST_LINES)
    records = batch_records(listing_df(spark, data), COMMUNITIES)
    got = sorted((r.hour, r.id, r.fetch_seq) for r in new_records(records, lines).collect())
    assert got == brute(rows, manifest)
