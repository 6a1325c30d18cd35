"""Landing-line validity and values against a plain Python JSON check of the same rules."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tickertide import schemas
from tickertide.operators.landing import parse_landing

TEXT = {"id", "subreddit", "title", "selftext", "permalink"}
COUNTS = {"ups", "num_comments", "engagement"}


class _Reject(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise _Reject(name)


def brute_record(line):
    """The parsed record of a valid line, or None; blank lines are None too."""
    if line.strip(" \t\r\n\f\v") == "":
        return None
    try:
        obj = json.loads(line, object_pairs_hook=_no_repeats, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    for k, v in obj.items():
        if k not in TEXT | COUNTS | {"created_utc"}:
            return None
        if v is None:
            continue
        if k in TEXT and not isinstance(v, str):
            return None
        if k in COUNTS and (isinstance(v, bool) or not isinstance(v, int) or not -(2**63) <= v < 2**63):
            return None
        if k == "created_utc" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return None
    return obj


# Made-up values and fragments, including deliberately damaged JSON.
VALUES = ['"x"', '"żółw 🚀"', '"a\\"b"', "5", "-3", "5.5", "1e3", '"5"', "null", "true", "[1]", '{"k": 1}',
          "1712000000", "1711830956.123", "99999999999999999999"]
KEYS = ["id", "subreddit", "title", "selftext", "permalink", "ups", "num_comments", "engagement", "created_utc", "flair"]
TAILS = ["", "", "", " ", "\t", " }", " x", "{}", "]", ",0", "],[1"]


@st.composite
def lines(draw):
    keys = draw(st.lists(st.sampled_from(KEYS), max_size=6))
    body = ", ".join(f'"{k}": {draw(st.sampled_from(VALUES))}' for k in keys)
    line = " " * draw(st.integers(0, 1)) + "{" + body + "}" + draw(st.sampled_from(TAILS))
    cut = draw(st.integers(0, 6))
    if cut == 1:
        line = line[: draw(st.integers(0, len(line)))]
    elif cut == 2:
        line = draw(st.sampled_from(["", "   ", "[]", "5", '"x"']))
    return line


@settings(max_examples=10, deadline=None)
@given(st.lists(lines(), min_size=1, max_size=40))
def test_validity_matches_python_json(spark, batch):
    import datetime as dt

    rows = [(dt.date(2024, 1, 1), "00", "f", i, line) for i, line in enumerate(batch)]
    parsed = parse_landing(spark.createDataFrame(rows, schemas.LANDING_LINES)).collect()
    for r in parsed:
        want = brute_record(r.line)
        assert r._valid == (want is not None), r.line
        if want is not None:
            for field in schemas.LANDING_COLUMNS:
                got, expected = r[field], want.get(field)
                if field == "created_utc" and expected is not None:
                    assert got == float(expected), r.line
                else:
                    assert got == expected, r.line
