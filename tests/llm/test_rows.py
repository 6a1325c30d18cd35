"""Mixing, packing and neighbour search on small made-up rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from tickertide.llm.mixing import mix_sources, source_targets
from tickertide.llm.neighbours import nearest_neighbours
from tickertide.llm.packing import best_boundaries, pack_documents


def test_targets_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # "a" wants a sixth but has room for 30; the rest is shared 2 to 3.
    assert got == {"a": 30.0, "b": 388.0, "c": 582.0, None: 0.0}


def test_mix_comes_near_the_targets(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 4}", 1 + i % 17) for i in range(3000)] + [(9000, None, None), (9001, None, 0), (5, "hot", 6), (None, "hot", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    for source in {r.source for r in got} - {None}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 40
    assert sorted(map(repr, mix_sources(docs).collect())) == sorted(map(repr, got))
    assert mix_sources(docs.limit(0)).count() == 0


def test_boundaries_pad_least():
    random = np.random.default_rng(2)
    for _ in range(60):
        lengths = sorted(random.choice(np.arange(1, 40), random.integers(1, 8), replace=False).tolist())
        counts = random.integers(1, 9, len(lengths)).tolist()
        buckets = int(random.integers(1, 5))
        cost = lambda tops: sum(c * min(t for t in tops if t >= n) for n, c in zip(lengths, counts, strict=True))
        best = min(cost({*tops, lengths[-1]}) for tops in itertools.combinations(lengths, min(buckets, len(lengths)) - 1))
        got = best_boundaries(lengths, counts, buckets)
        assert cost(got) == best and len(got) <= buckets


def test_every_document_has_one_place(spark):
    rows = [(i, int(n)) for i, n in enumerate(np.random.default_rng(3).integers(0, 900, 2000))] + [(5000, None), (5001, 70_000), (7, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    batches = {}
    for r in pack_documents(docs, buckets=6, batch_tokens=4096).collect():
        assert (r.n_tokens or 0) <= r.padded_length
        batches.setdefault((r.padded_length, r.batch), []).append(r.place)
    assert sum(map(len, batches.values())) == len(rows) and len({length for length, _ in batches}) == 6
    assert all(sorted(p) == list(range(len(p))) and (len(p) == 1 or len(p) * length <= 4096) for (length, _), p in batches.items())
    assert pack_documents(docs.limit(0)).count() == 0


def test_neighbours_of_clustered_vectors(spark):
    random = np.random.default_rng(4)
    points = (random.normal(0, 5, (40, 8))[random.integers(0, 40, 3000)] + random.normal(0, 1, (3000, 8))).astype(np.float32)
    points[100:400] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [None] * 8), (5400, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3000, 100))
    hits, exact = 0, points.astype(np.float64)
    for query, found in got.items():
        apart = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        apart[query] = np.inf
        assert sorted(found) == list(range(1, 11)) and all(np.isclose(score, apart[i]) for i, score in found.values())
        hits += len({i for i, _ in found.values()} & set(np.lexsort((np.arange(3000), apart))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(got)
    assert [got[200][k][0] for k in (1, 2, 10)] == [100, 101, 109]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
