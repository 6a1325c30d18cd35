"""The latest-sighting and first-capture rules against a plain Python version."""

import functools

from hypothesis import given, settings
from hypothesis import strategies as st

from tickertide.operators.ingest import first_per_key
from tickertide.operators.models import LATEST_ORDER, dedup_latest

COLS = ["id", "subreddit", "title", "selftext", "ups", "num_comments", "engagement", "created_utc"]
SCHEMA = "id string, subreddit string, title string, selftext string, ups bigint, num_comments bigint, engagement bigint, created_utc double"

small_text = st.one_of(st.none(), st.sampled_from(["", "a", "b", "ß", "Z"]))
small_int = st.one_of(st.none(), st.integers(-2, 2))
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["p1", "p2", "p3"])),
        small_text,
        small_text,
        small_text,
        small_int,
        small_int,
        small_int,
        st.one_of(st.none(), st.sampled_from([1.0, 1.5, 2.0])),
    ),
    min_size=1,
    max_size=30,
)


def _desc_nulls_last(a, b):
    for col in LATEST_ORDER:
        i = COLS.index(col)
        x, y = a[i], b[i]
        if x == y:
            continue
        if x is None:
            return 1
        if y is None:
            return -1
        if isinstance(x, str):
            x, y = x.encode(), y.encode()
        return -1 if x > y else 1
    return 0


def brute_latest(data):
    groups = {}
    for r in data:
        groups.setdefault(r[0], []).append(r)
    out = []
    for rs in groups.values():
        best = sorted(rs, key=functools.cmp_to_key(_desc_nulls_last))[0]
        out.append(tuple(best))
    return out


def _key(r):
    return tuple((v is None, v) for v in r)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_dedup_latest_matches_python(spark, data):
    got = [tuple(r) for r in dedup_latest(spark.createDataFrame(data, SCHEMA), "id").collect()]
    want = brute_latest(data)
    assert len(got) == len(want)
    # Rows tied on the whole order may differ elsewhere only in columns outside it; here every column is in it.
    assert sorted(got, key=_key) == sorted(want, key=_key)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from(["a", "b"]), st.integers(0, 50)), min_size=1, max_size=30, unique_by=lambda t: t[2]))
def test_first_per_key_matches_python(spark, data):
    df = spark.createDataFrame(data, "run_id bigint, id string, fetch_seq bigint")
    got = sorted(tuple(r) for r in first_per_key(df, ["run_id", "id"], "fetch_seq").collect())
    want = {}
    for run, i, seq in data:
        if (run, i) not in want or seq < want[(run, i)]:
            want[(run, i)] = seq
    assert got == sorted((run, i, seq) for (run, i), seq in want.items())
