"""Clustering of vectors around centroids, exact and with few distances computed.

Each vector keeps, for every centroid, the distance found when that was last
computed, and the round of it.  The centroids of all rounds are kept too.  A
distance can have changed by at most the length of the straight way from the
centroid's place in that round to its place now.  That is never longer, and
often much shorter, than the sum of the steps in between.  Only centroids that
could be nearer by this bound are measured again, exactly and in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.work import Stages

_LARGEST = 1 << 27  # components up to here keep every squared distance within 64 bits
_SLACK = 1e-9  # share of a distance that rounding may take
_STATE = "id long, vector binary, cluster int, distance long, measured binary, seen binary, members long, sums array<long>"
_COLUMNS = [field.split()[0] for field in _STATE.split(", ")]


def _whole_vectors(dimensions: int, scale: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scaled and rounded down vectors; rows whose vector takes no part are left out."""
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
            fitting = np.flatnonzero(lengths == dimensions)
            taken = vectors.take(pa.array(fitting))
            values = taken.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
            with np.errstate(invalid="ignore", over="ignore"):
                values = np.floor(values * scale)
                usable = (np.abs(values) <= _LARGEST).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(fitting[usable])), _packed(values[usable].astype(np.int32))], ["id", "vector"]
            )

    return convert


def _packed(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def _nearest(vectors, history, cluster, measured, seen) -> np.ndarray:
    """Update the nearest centroid of each vector and what is known of the others; returns exact squared distances.

    ``history`` has the centroids of all rounds, newest last.  ``measured``
    and ``seen`` hold, per vector and centroid, the last distance computed and
    its round.  Equal distances go to the smaller number.
    """
    now, centroids = len(history) - 1, history[-1]
    moved = np.sqrt(((history[:-1].astype(np.float64) - centroids) ** 2).sum(axis=2))
    best = np.zeros(len(vectors), np.int64)
    for c in np.unique(cluster):
        own = np.flatnonzero(cluster == c)
        best[own] = _squared(vectors[own], centroids[c])
        measured[own, c], seen[own, c] = np.sqrt(best[own]), now
    for c, centroid in enumerate(centroids):
        known = seen[:, c]
        away = np.where(known < now, moved[np.minimum(known, now - 1), c], 0) if now else 0
        bound = measured[:, c] - away - _SLACK * (measured[:, c] + away)
        open_ = np.flatnonzero((bound <= np.sqrt(best)) & (known < now))
        found = _squared(vectors[open_], centroid)
        measured[open_, c], seen[open_, c] = np.sqrt(found), now
        nearer = (found < best[open_]) | ((found == best[open_]) & (c < cluster[open_]))
        best[open_[nearer]], cluster[open_[nearer]] = found[nearer], c
    return best


def _assigned(history: np.ndarray):
    rounds, count, width = history.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors with their nearest centroid, and after them one row per centroid that adds up its vectors."""
        members, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), np.int32, width).astype(np.int64)
            if rounds == 1:
                cluster, measured = np.zeros(len(vectors), np.int32), np.zeros((len(vectors), count))
                seen = np.full((len(vectors), count), -1, np.int16)
            else:
                cluster = batch.column("cluster").to_numpy().copy()
                measured = _matrix(batch.column("measured"), np.float64, count).copy()
                seen = _matrix(batch.column("seen"), np.int16, count).copy()
            best = _nearest(vectors, history, cluster, measured, seen)
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                members[c] += len(own)
                sums[c] += own.sum(axis=0)
            none = pa.nulls(len(vectors), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column("id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(best)],
                    *[_packed(measured), _packed(seen), none, pa.nulls(len(vectors), pa.list_(pa.int64()))],
                ],
                _COLUMNS,
            )
        own = np.flatnonzero(members)
        none = [pa.nulls(len(own), kind) for kind in (pa.int64(), pa.binary())]
        totals = pa.array(list(sums[own]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [none[0], none[1], pa.array(own, pa.int32()), none[0], none[1], none[1], pa.array(members[own]), totals], _COLUMNS
        )

    return assign


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded down mean of its vectors; one without vectors stays."""
    parts = state.where("members is not null").select("cluster", "members", F.posexplode("sums").alias("at", "part"))
    wide = "decimal(38,0)"
    totals = parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast(wide)).alias("total"), F.sum(F.col("members").cast(wide)).alias("members"))
    centroids = centroids.copy()
    for row in totals.collect():  # one number for each component of each centroid
        centroids[row["cluster"], row["at"]] = int(row["total"]) // int(row["members"])
    return centroids


def cluster_vectors(
    vectors: DataFrame, start_order: Column, count: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the ``vectors`` (id, vector); returns id, cluster and squared distance per row, and the centroids.

    Components are multiplied by ``scale`` and rounded down, so that all
    distances and means are exact and reruns agree.  The centroids start as the
    ``count`` vectors that are first by ``start_order`` (an expression over id),
    or fewer if there are fewer.  Each round assigns every vector to the nearest
    centroid and moves the centroids to the means; a last assignment follows.

    Vectors take no part, and are not returned, if they are null, have other than
    ``dimensions`` components, hold null or non-finite ones, or ones beyond 2**27
    once scaled.  Rows without an id take part, but no centroid starts at one.
    Repeated rows count as often as they occur.  Without vectors the result is empty.
    """
    stages = Stages(vectors.sparkSession, "clusters")
    points = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    state = stages.write(points.mapInArrow(_whole_vectors(dimensions, scale), "id long, vector binary"))
    order = [start_order.alias("_order"), "vector"]
    first = state.where("id is not null").select(*order).orderBy("_order", "vector").limit(count).collect()
    centroids = np.array([np.frombuffer(row["vector"], np.int32) for row in first], np.int64).reshape(-1, dimensions)
    if not first:
        return state.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), centroids
    history = centroids[None]
    for step in range(rounds + 1):
        state = stages.write(state.where("vector is not null").mapInArrow(_assigned(history), _STATE))
        if step < rounds:
            history = np.concatenate([history, _moved(state, history[-1])[None]])
    return state.where("vector is not null").select("id", "cluster", "distance"), history[-1]


def centroid_digests(centroids: np.ndarray) -> list[str]:
    """SHA-256 of each centroid's components, written as decimal numbers between commas."""
    return [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
