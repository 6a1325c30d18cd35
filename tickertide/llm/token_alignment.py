"""Where two tokenizers agree: groups of tokens that cover the same bytes of a text.

The ends of both tokenizers' tokens are compared by divide and conquer.  In each
stretch of a text a common end is looked for near the middle, by bisection
in the other tokenizer's ends; it cuts the stretch in two, and both halves are
treated alike.  A stretch without a common end inside is one group.  All
stretches of many texts take each step together, as arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.arrays import row_slices, utf8
from tickertide.llm.tokenizer_files import ByteLevelTokenizer, PieceTokenizer
from tickertide.llm.work import arrow_batches, cut

_SLICE = 1 << 18  # bytes of text aligned at once
_TOKENS = 1 << 17  # tokens of either side written out or counted at once
_ROWS = 1000  # texts handed over at once; their tokens take several times their room
_GROUPS = "doc_id long, a array<int>, b array<int>, a_ends array<int>, b_ends array<int>"
_DIGEST = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>"


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: the group of each member, and its number in it from 0."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _middle_cuts(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch ``low`` to ``high`` - 1 of ``ends_a``: its member closest to the middle that is in ``ends_b``, or -1."""
    middle, size = (low + high) // 2, high - low
    found = np.full(len(low), -1)
    open_, done, reach = np.arange(len(low)), 0, 1
    while len(open_):
        stretch, nth = _numbered(np.minimum(size[open_], reach) - done)
        stretch, nth = open_[stretch], nth + done
        # Outwards from the middle: 0, -1, 1, -2, 2 and so on.
        at = middle[stretch] + np.where(nth % 2, -(nth + 1) // 2, nth // 2)
        hits = np.flatnonzero(ends_b[np.searchsorted(ends_b, ends_a[at])] == ends_a[at])
        stretches, first = np.unique(stretch[hits], return_index=True)
        found[stretches] = at[hits[first]]
        open_ = open_[(found[open_] < 0) & (size[open_] > reach)]
        done, reach = reach, 2 * reach
    return found


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The positions in ``ends_a`` whose value is also in ``ends_b``, ascending.

    Both are strictly ascending.  ``texts`` are the offsets of texts among
    ``ends_a``; the last end of each text is known to be common.
    """
    last = texts[1:][np.diff(texts) > 0] - 1
    low, high = texts[:-1][np.diff(texts) > 0], last
    cuts = [last]
    while len(low):
        middle = _middle_cuts(ends_a, ends_b, low, high)
        split = middle >= 0
        low, high, middle = low[split], high[split], middle[split]
        cuts.append(middle)
        low, high = np.concatenate([low, middle + 1]), np.concatenate([middle, high])
        low, high = low[high > low], high[high > low]
    return np.sort(np.concatenate(cuts))


def _same_bytes(ids: np.ndarray, token_bytes: list[bytes], text: bytes) -> bool:
    return b"".join([token_bytes[n] for n in ids.tolist()]) == text


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(part) for part in parts]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))


def _aligned(byte_level: str, pieces: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = ByteLevelTokenizer(byte_level), PieceTokenizer(pieces)
        lengths = [np.array([len(token) for token in each.token_bytes]) for each in (one, two)]
        for batch in batches:
            _, offsets = utf8(batch.column("text"))
            for first, last in row_slices(offsets, _SLICE):
                texts = [text or "" for text in batch.column("text").slice(first, last - first).to_pylist()]
                tokens_a, tokens_b = one.encode([" " + text for text in texts]), two.encode(texts)
                for n, text in enumerate(texts):
                    whole = b" " + text.encode()
                    if not text or not (_same_bytes(tokens_a[n], one.token_bytes, whole) and _same_bytes(tokens_b[n], two.token_bytes, whole)):
                        tokens_a[n] = tokens_b[n] = np.zeros(0, np.int64)
                a, b = np.concatenate(tokens_a), np.concatenate(tokens_b)
                places = [np.append(0, np.cumsum([len(part) for part in parts])) for parts in (tokens_a, tokens_b)]
                # Aligned texts have the same bytes in both, so the running ends of the whole slice match as well.
                ends_a, ends_b = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
                cuts_a = shared_ends(ends_a, ends_b, places[0])
                cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
                borders = np.searchsorted(cuts_a, places[0])
                owner = np.repeat(np.arange(len(texts)), np.diff(borders))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        _lists(tokens_a),
                        _lists(tokens_b),
                        pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(cuts_a + 1 - places[0][owner], pa.int32())),
                        pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(cuts_b + 1 - places[1][owner], pa.int32())),
                    ],
                    ["doc_id", "a", "b", "a_ends", "b_ends"],
                )

    return align


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its tokens by two tokenizers, cut into groups of equal bytes.

    ``byte_level`` and ``pieces`` are paths of tokenizer files that every
    executor can read.  ``a`` and ``b`` hold the token ids; a_ends and b_ends say,
    for each group, how many tokens of ``a`` and ``b`` there are up to its end.  All
    four are empty if the text is null or empty, or if a tokenizer changes it.
    """
    return _texts(docs).mapInArrow(_aligned(byte_level, pieces), _GROUPS)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded number of tokens; a longer row stands alone."""
    for batch in batches:
        for first, last in row_slices(batch.column("a").offsets.to_numpy(), _TOKENS):
            yield batch.slice(first, last - first)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Written-out groups as SHA-256, and the last token of each group on either side."""
    names = np.zeros(0, object)
    for batch in _slices(batches):
        ids, counts, ends, groups = {}, {}, {}, None
        for side in "ab":
            tokens, inner = batch.column(side), batch.column(f"{side}_ends")
            ids[side], counts[side] = tokens.flatten().to_numpy(), np.diff(tokens.offsets.to_numpy())
            groups = np.diff(inner.offsets.to_numpy())
            starts = np.cumsum(counts[side]) - counts[side]
            ends[side] = inner.flatten().to_numpy() + np.repeat(starts, groups)
        highest = max((int(part.max()) for part in ids.values() if len(part)), default=-1)
        if 4 * (highest + 1) > len(names):
            names = np.array([f"{n}{mark}".encode() for n in range(highest + 1) for mark in (",", "|", ";", "")], object)
        # Each token goes behind those of earlier groups; within a group those of a come first.
        mark = {side: np.zeros(len(ids[side]), np.int64) for side in "ab"}
        mark["a"][ends["a"] - 1] = 1
        mark["b"][ends["b"] - 1] = 2
        mark["b"][np.cumsum(counts["b"])[counts["b"] > 0] - 1] = 3
        sizes = {side: np.diff(ends[side], prepend=0) for side in "ab"}
        written = np.zeros(len(ids["a"]) + len(ids["b"]), np.int64)
        written[np.arange(len(ids["a"])) + np.repeat(ends["b"] - sizes["b"], sizes["a"])] = 4 * ids["a"] + mark["a"]
        written[np.arange(len(ids["b"])) + np.repeat(ends["a"], sizes["b"])] = 4 * ids["b"] + mark["b"]
        borders = np.append(0, np.cumsum(counts["a"] + counts["b"]))
        parts = [names[written[low:high]].tolist() for low, high in zip(borders[:-1], borders[1:])]
        places = pa.array(np.append(0, np.cumsum(groups)), pa.int32())
        last = [pa.ListArray.from_arrays(places, pa.array(ids[side][ends[side] - 1], pa.int32())) for side in "ab"]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts["a"], pa.int64()),
                pa.array(counts["b"], pa.int64()),
                pa.array(groups, pa.int64()),
                pa.array([hashlib.sha256(b"".join(part)).hexdigest() if part else "" for part in parts]),
                *last,
            ],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b"],
        )


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Linked ids as one number each."""
    return (batch.column("b").flatten().to_numpy().astype(np.int64) << 32) | batch.column("a").flatten().to_numpy()


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in np.unique(_pairs(batch), return_counts=True)], ["pair", "links"])


def link_counts(digests: DataFrame) -> DataFrame:
    """How many links of the whole corpus join each pair of ids (pair: b's id * 2**32 + a's id)."""
    found = digests.select("a", "b").mapInArrow(_pair_counts, "pair long, links long")
    return found.groupBy("pair").agg(F.sum("links").alias("links"))


def summarise_alignment(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Counts per document of what ``align_tokens`` finds, with the corpus-wide standing of its links.

    A link joins two tokens that end together, which are the last of each
    group.  n_best counts the links whose pair is the most frequent of its b
    id; count_sum adds up the frequencies of all links.  groups_sha256 digests
    the groups, written as ``a1,a2|b1;a3|b2,b3``; it is '' without tokens.

    The table of pair frequencies is broadcast.  Of two tokens that end together
    the shorter is an end of the longer, so there are at most as many pairs as
    the two vocabularies have bytes, however large the corpus is.
    """
    align = _aligned(byte_level, pieces)
    spark = docs.sparkSession
    with arrow_batches(spark, _ROWS):
        # Both steps in one pass, so that the tokens stay inside the task.
        digests = cut(_texts(docs).mapInArrow(lambda batches: _digests(align(batches)), _DIGEST), "token-links")
        counts = link_counts(digests).toArrow().sort_by("pair")
    pairs, links = (counts.column(name).to_numpy() for name in ("pair", "links"))
    most = np.zeros(int(pairs[-1] >> 32) + 1 if len(pairs) else 0, np.int64)
    np.maximum.at(most, pairs >> 32, links)
    table = spark.sparkContext.broadcast((pairs, links, links == most[pairs >> 32]))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = table.value
        for batch in _slices(batches):
            at = np.searchsorted(pairs, _pairs(batch))
            borders = batch.column("a").offsets.to_numpy()
            totals = [np.diff(np.append(0, np.cumsum(part[at], dtype=np.int64))[borders - borders[0]]) for part in (best, links)]
            plain = [batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")]
            yield pa.RecordBatch.from_arrays(
                [*plain, pa.array(np.diff(borders), pa.int64()), *[pa.array(total) for total in totals]],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"],
            )

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    with arrow_batches(spark, _ROWS):
        return cut(digests.mapInArrow(rated, schema), "alignment")
