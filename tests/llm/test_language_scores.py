"""Language scores of whole tables against plain Python, and counts of very large corpora."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickertide.llm import jobs
from tickertide.llm.arrays import pack
from tickertide.llm.language_model import _add_up, _read_counts


def test_counts_beyond_32_bits():
    most = (1 << 32) - 1
    keys, counts = np.array([3, 5, 3, 7], np.uint64), np.array([most, 1, most, 2], np.uint32)
    cuts = np.array([0, 2, 4])
    asked = pa.table([pa.array([0, 0], pa.int32()), pa.array([0, 1], pa.int32()), pack(keys, cuts), pack(counts, cuts)], ["bin", "block", "keys", "counts"])
    large = _add_up(asked)
    assert sum(large["tokens"].to_pylist()) == 2 * most + 3 and sum(large["types"].to_pylist()) == 3
    small = _add_up(asked.set_column(3, "counts", pack(np.ones(4, np.uint32), cuts)))
    assert small["high"].to_pylist() == [b"", b""]
    assert _read_counts(pa.concat_tables([small, large, small])).tolist() == [2, 1, 2, 1, 2 * most, 1, 2 * most, 2, 2, 1, 2, 1]


def test_whole_table_against_plain_counts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(lower)), None] for r in docs}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    seen = Counter(t for i, ts in tokens.items() if not held_out[i] for t in ts)
    size = seen.total()
    got = {r.doc_id: r for r in jobs.language_scores(spark, tables).collect()}
    assert got.keys() == tokens.keys()
    for i, ts in tokens.items():
        row = got[i]
        base = sum(math.log10((seen[t] + 0.5) / (size + 0.5 * (len(seen) + 1))) for t in ts)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], len(ts), sum(seen[t] > 0 for t in ts), size)
        assert row.base_score == pytest.approx(base) and row.score < 0
    unseen = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
