"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a sample of vectors is cut into parts of equal size with
few links between them, so near vectors mostly lie together.  A small linear
classifier learns which part a vector belongs to.  It then places every vector
of the table and sends each query to its most probable parts, where the true
distances decide.  How many parts a query visits is set by the recall measured
on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.work import cut

_LINKS = 10  # neighbours of each vector in the graph
_CHUNK = 4096  # vectors of a part compared at once
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Router:
    """A linear classifier from vectors to parts, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` most probable parts of each vector, best first."""
        odds = vectors @ self.weights + self.bias
        return np.argsort(-odds, axis=1, kind="stable")[:, :most]


def nearest(queries: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` nearest vectors of each query, by brute force in blocks."""
    norms = (vectors**2).sum(1)
    found = []
    for first in range(0, len(queries), 512):
        apart = norms - 2 * queries[first : first + 512] @ vectors.T
        found.append(np.argpartition(apart, min(count, len(vectors) - 1), axis=1)[:, :count].copy())
    return np.concatenate(found)


def balanced_parts(links: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few links between them.

    Starts from halves along the widest direction, halved again and again.  Then
    vectors move to the part that holds most of their neighbours while it has room.
    """
    size = len(vectors)
    part = np.zeros(size, np.int64)
    groups = [np.arange(size)]
    while len(groups) < parts:
        groups.sort(key=len)
        largest = groups.pop()
        around = vectors[largest] - vectors[largest].mean(0)
        direction = np.linalg.eigh(around.T @ around)[1][:, -1]
        order = largest[np.argsort(around @ direction, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for number, group in enumerate(groups):
        part[group] = number
    room = int(np.ceil(1.1 * size / parts))
    sizes = np.bincount(part, minlength=parts)
    incoming = np.argsort(links.ravel(), kind="stable")
    cuts = np.searchsorted(links.ravel()[incoming], np.arange(size + 1))
    for _ in range(rounds):
        moved = 0
        for node in np.random.default_rng(3).permutation(size):
            around = np.concatenate([links[node], incoming[cuts[node] : cuts[node + 1]] // links.shape[1]])
            votes = np.bincount(part[around], minlength=parts)
            votes[sizes >= room] = 0
            best = int(votes.argmax())
            if votes[best] > np.count_nonzero(part[around] == part[node]):
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
                moved += 1
        if moved < size // 200:
            break
    return part


def _fit_classifier(vectors: np.ndarray, part: np.ndarray, parts: int, passes: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression by Adam."""
    random = np.random.default_rng(5)
    scale = np.sqrt((vectors**2).mean()) or 1.0
    inputs = np.concatenate([vectors / scale, np.ones((len(vectors), 1))], axis=1)
    weights, speed, power, step = np.zeros((inputs.shape[1], parts)), 0.0, 0.0, 0
    for turn in range(passes):
        for batch in np.array_split(random.permutation(len(inputs)), max(1, len(inputs) // 256)):
            odds = inputs[batch] @ weights
            odds = np.exp(odds - odds.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            odds[np.arange(len(batch)), part[batch]] -= 1
            slope = inputs[batch].T @ odds / len(batch) + 1e-5 * weights
            step += 1
            speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
            pace = 0.05 * (1 - turn / passes)
            weights = weights - pace * speed / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return weights[:-1] / scale, weights[-1]


def fit_router(sample: np.ndarray, parts: int, count: int, recall: float) -> Router:
    """Learn parts and classifier from a sample, and the visits that reach ``recall`` on it."""
    parts = max(1, min(parts, len(sample) // (4 * _LINKS)))
    if parts == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), 1)
    links = nearest(sample, sample, _LINKS + 1)
    part = balanced_parts(links, sample, parts)
    router = Router(*_fit_classifier(sample, part, parts), parts)
    # A vector's own row is among its neighbours here; it adds one certain hit to each.
    probes = np.arange(0, len(sample), max(1, len(sample) // 2000))
    truth = nearest(sample[probes], sample, count + 1)
    order = router.ranked(sample, parts)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(parts)[None, :], axis=1)
    visit = np.take_along_axis(rank[probes], order[truth, 0], axis=1)[truth != probes[:, None]]
    visits = int(np.quantile(visit, recall, method="higher")) + 1 if len(visit) else 1
    return Router(router.weights, router.bias, visits)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))


def _search(count: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """The nearest vectors of this chunk for each query, by distance, then id."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            ids = vectors["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, points = ids[order], _matrix(vectors["vector"])[order]
            norms = (points**2).sum(1)
            last = min(count, len(ids)) - 1
            for query, point in zip(queries["query_id"].to_numpy(), _matrix(queries["point"]), strict=True):
                about = norms - 2 * points @ point
                about[ids == query] = np.inf
                limit = np.partition(about, last)[last]
                # Room for rounding, so that no equal distance is lost before the exact one decides.
                near = np.flatnonzero((about <= limit + 1e-9 * (1 + abs(limit) + point @ point)) & (ids != query))
                exact = np.sqrt(((points[near] - point) ** 2).sum(1))
                best = np.argsort(exact, kind="stable")[:count]
                found.append((np.full(len(best), query), ids[near[best]], exact[best]))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 10, recall: float = 0.95, most_sampled: int = 16_384) -> DataFrame:
    """The ``count`` nearest vectors by Euclidean distance for each row where ``queries`` holds.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank from 1, vec_id
    and score, the distance in double precision; ties go to the smaller id.  All
    rows but the query's own are candidates.  Null and zero vectors, those with
    null or non-finite components, and those of another length than most take no
    part.  Parts are learned from at most ``most_sampled`` rows, chosen by a hash
    of the id; every row is placed and searched.
    """
    embedding = F.transform("embedding", lambda x: x.cast("double"))
    sound = ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(embedding, lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked")
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    width, rows = lengths or (1, 0)
    usable = usable.where(F.size("vector") == width)
    sample = usable.select("vec_id", "vector").orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id").limit(most_sampled).toArrow()
    router = fit_router(_matrix(sample["vector"]).reshape(-1, width), -(-rows // 1024) if rows < 256 * 1024 else 256, count, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.ranked(_matrix(batch.column("vector")), router.visits)
                lists = pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1], pa.array(parts.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "asked", "parts"])

    placed = cut(usable.mapInArrow(place, "vec_id long, vector array<double>, asked boolean, parts array<int>"), "placed-vectors")
    home = placed.withColumn("part", F.col("parts")[0])
    chunks = home.groupBy("part").agg(F.ceil(F.count("*") / _CHUNK).alias("chunks"))  # one row for each part
    home = home.join(F.broadcast(chunks), "part").select("part", F.pmod(F.xxhash64("vec_id"), "chunks").alias("chunk"), "vec_id", "vector")
    sent = placed.where("asked").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("point"), F.explode("parts").alias("part"))
    sent = sent.join(F.broadcast(chunks), "part")
    sent = sent.select(F.col("part").alias("to_part"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("to_chunk"), "query_id", "point")
    found = sent.groupBy("to_part", "to_chunk").cogroup(home.groupBy("part", "chunk")).applyInArrow(_search(count), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
