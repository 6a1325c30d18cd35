"""Exact removal of passages that an earlier document already holds.

Every string of ``length`` bytes that also starts in a document with a smaller
id is a repeat, and each byte covered by one is removed.  The search is exact
and covers every byte of every text, in three steps over blocks of documents:

1. Each string is named by the smallest 16-byte hash inside it, so equal
   strings share a name.  Neighbouring strings mostly share theirs and form a
   run.  Names that only one document uses drop out.  A name can gather
   different runs from very many documents, as at the edges of a passage that
   they share.  Above ``batch_bytes`` its strings are named by a hash of the
   whole string instead, which still lets equal ones meet.
2. The remaining runs go to bins by name, one copy of each per block.  A
   suffix array over a bin, built by two-stage sorting, brings equal strings
   together; adjacent common prefixes tell where they start and end.
3. Each block learns which of its strings are repeats and cuts them out.

Whatever a bin answers is one bit per string in the order that the block sent
them, so answers stay far smaller than texts.  A passage that a third of all
documents share travels once per block, not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.arrays import U64, bin_cuts, mix, pack, prefix_hash, stretch_hash, unpack, utf8
from tickertide.llm.suffix_array import sort_suffixes
from tickertide.llm.work import block_count, cut

_GRAM = 16  # bytes hashed to name a string
_SLICE = 1 << 17  # bytes handled at once
_NO_ID = np.iinfo(np.int64).max

_NAMES = "bin int, block int, names binary, several binary, loads binary"
_RUNS = "bin int, block int, names binary, owners binary, sizes binary, content binary"
_BITS = "bin int, block int, size long, bits binary"
_KEPT = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def _names(data: np.ndarray, length: int) -> np.ndarray:
    """For each start of a ``length``-byte string, the smallest hash of the 16-byte grams in it."""
    wide = data.astype(np.uint64)
    for step, shift in ((1, 8), (2, 16), (4, 32)):
        wide = wide[:-step] | (wide[step:] << U64(shift))
    least = wide[:-8] * U64(0x9E3779B97F4A7C15)
    least ^= least >> U64(29)
    least += wide[8:]
    least *= U64(0xD6E8FEB86659FD93)
    least ^= least >> U64(32)
    width, reach = length - _GRAM + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    return least


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring string starts under one name: names, first starts, numbers of starts, rows."""
    places, names = [], []
    for start in range(0, max(len(data) - length + 1, 0), _SLICE):
        least = _names(data[start : start + _SLICE + length - 1], length)
        change = np.flatnonzero(least[1:] != least[:-1]) + 1
        # Rows start runs of their own, and none starts where a row is about to end.
        edges = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, start + len(least))] - start
        change = np.sort(np.concatenate([[0], change, edges]))
        places.append(change + start)
        names.append(least[change])
    if not places:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    places, names = np.concatenate(places), np.concatenate(names)
    rows = np.searchsorted(offsets, places, side="right") - 1
    # A run that goes on in the next slice is one run, however the rows lie in the slices.
    new = np.ones(len(places), bool)
    new[1:] = ((names[1:] != names[:-1]) | (rows[1:] != rows[:-1])) & (places[1:] != places[:-1])
    places, names, rows = places[new], names[new], rows[new]
    ends = np.minimum(np.append(places[1:], len(data)), offsets[rows + 1] - length + 1)
    full = ends > places
    # Minima crowd near zero; scrambled again they spread evenly over the bins.
    return mix(names[full] + U64(1)), places[full], (ends - places)[full], rows[full]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` joined."""
    ends = np.cumsum(sizes)
    joined = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    at = 0
    while at < len(starts):
        low = ends[at] - sizes[at]
        last = max(int(np.searchsorted(ends, low + _SLICE)), at + 1)
        shift = starts[at:last] - (ends[at:last] - sizes[at:last])
        joined[low : ends[last - 1]] = data[np.repeat(shift, sizes[at:last]) + np.arange(low, ends[last - 1])]
        at = last
    return joined


def _joined_bits(answers: pa.Table) -> np.ndarray:
    """The answers of all bins to one block, in the order in which the block asked."""
    answers = answers.sort_by("bin")
    bits, offsets = unpack(answers["bits"], np.uint8)
    sizes = answers["size"].to_numpy()
    parts = [np.unpackbits(bits[a:b], count=int(n)) for a, b, n in zip(offsets[:-1], offsets[1:], sizes, strict=True)]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)


def _answers(table: pa.Table, sizes: np.ndarray, flags: np.ndarray) -> pa.Table:
    """One row of bits for each row asked."""
    ends = np.cumsum(sizes)
    bits = [np.packbits(flags[end - size : end]).tobytes() for size, end in zip(sizes, ends, strict=True)]
    return pa.table([table["bin"], table["block"], pa.array(sizes, pa.int64()), pa.array(bits, pa.binary())], ["bin", "block", "size", "bits"])


class _Block:
    """The strings of one block of documents, cut into runs by name."""

    def __init__(self, table: pa.Table, length: int) -> None:
        self.length = length
        self.ids = table["doc_id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
        self.data, self.offsets = utf8(table["text"])
        self.names, self.starts, self.counts, self.rows = _runs(self.data, self.offsets, length)
        self.order = np.argsort(self.names)

    def _hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hashes of stretches of the texts, given in order of their starts."""
        content = np.zeros(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            last = max(int(np.searchsorted(starts, starts[at] + _SLICE)), at + 1)
            low, high = starts[at], int((starts[at:last] + sizes[at:last]).max())
            content[at:last] = stretch_hash(prefix_hash(self.data[low:high]), starts[at:last] - low, starts[at:last] + sizes[at:last] - low)
            at = last
        return content

    def distinct_names(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The names in order, whether more than one document of the block uses each, and the bytes of its different runs."""
        names, ids = self.names[self.order], self.ids[self.rows[self.order]]
        if not len(names):
            return names, np.zeros(0, bool), np.zeros(0, np.int64)
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        uses = np.diff(np.append(first, len(names)))
        loads = self.counts + self.length - 1
        runs = np.sort(self.order[np.repeat(uses > 1, uses)])
        _, once = np.unique(self._hashes(self.starts[runs], loads[runs]), return_index=True)
        loads[np.delete(runs, once)] = 0
        return names[first], np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first), np.add.reduceat(loads[self.order], first)

    def keep_shared(self, answers: np.ndarray) -> None:
        """Keep the runs under shared names and find the distinct ones among them.

        ``answers`` has two flags for each name: shared and crowded.  Runs under
        crowded names are cut into single strings, each named by its own hash.
        Of equal runs the one in the smallest document is the head; in later
        documents all its strings are repeats.
        """
        ordered = self.names[self.order]
        number = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]) - 1
        shared, crowded = np.zeros((2, len(ordered)), bool)
        shared[self.order], crowded[self.order] = answers[number].T
        kept = np.flatnonzero(shared)
        names, starts, counts, rows, crowded = self.names[kept], self.starts[kept], self.counts[kept], self.rows[kept], crowded[kept]
        if crowded.any():
            pieces = np.where(crowded, counts, 1)
            within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            counts = np.repeat(np.where(crowded, 1, counts), pieces)
            names, starts, rows, crowded = np.repeat(names, pieces), np.repeat(starts, pieces) + within, np.repeat(rows, pieces), np.repeat(crowded, pieces)
        sizes = counts + self.length - 1
        content = self._hashes(starts, sizes)
        names = np.where(crowded, content, names)
        owners = self.ids[rows]
        order = np.lexsort((owners, content, names))
        self.names, self.starts, self.counts, self.sizes = names[order], starts[order], counts[order], sizes[order]
        self.owners, content = owners[order], content[order]
        new = np.ones(len(order), bool)
        new[1:] = (self.names[1:] != self.names[:-1]) | (content[1:] != content[:-1])
        self.heads = np.flatnonzero(new)
        self.head_of = np.cumsum(new) - 1


def _ask_names(length: int, bins: int):
    def ask(table: pa.Table) -> pa.Table:
        names, several, loads = _Block(table, length).distinct_names()
        cuts = bin_cuts(names, bins)
        full = np.flatnonzero(np.diff(cuts))
        flags = [np.packbits(several[cuts[b] : cuts[b + 1]]).tobytes() for b in full]
        block = pa.array(np.full(len(full), table["block"][0].as_py()), pa.int32())
        edges = np.append(cuts[full], len(names))
        # Eighths of a power of two, so that a byte is enough.
        loads = np.ceil(8 * np.log2(loads)).astype(np.uint8)
        return pa.table([pa.array(full, pa.int32()), block, pack(names, edges), pa.array(flags, pa.binary()), pack(loads, edges)], ["bin", "block", "names", "several", "loads"])

    return ask


def _shared_names(batch_bytes: int):
    def answer(table: pa.Table) -> pa.Table:
        """For each block that asked, which names are used by several documents, and which of them are crowded."""
        names, offsets = unpack(table["names"], np.uint64)
        sizes = np.diff(offsets)
        bits, places = unpack(table["several"], np.uint8)
        several = np.concatenate([np.unpackbits(bits[a:b], count=int(n)) for a, b, n in zip(places[:-1], places[1:], sizes, strict=True)]).astype(bool)
        loads = np.exp2(unpack(table["loads"], np.uint8)[0] / 8)
        order = np.argsort(names)
        new = np.append(True, names[order][1:] != names[order][:-1])
        first = np.flatnonzero(new)
        shared = (np.diff(np.append(first, len(names))) > 1) | np.logical_or.reduceat(several[order], first)
        crowded = shared & (np.add.reduceat(loads[order], first) > batch_bytes)
        flags = np.zeros((len(names), 2), bool)
        flags[order] = np.stack([shared, crowded], 1)[np.cumsum(new) - 1]
        return _answers(table, 2 * sizes, flags.ravel())

    return answer


def _ask_runs(length: int, bins: int):
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length)
        block.keep_shared(_joined_bits(answers).reshape(-1, 2))
        heads = block.heads
        names, sizes = block.names[heads], block.sizes[heads]
        cuts = bin_cuts(names, bins)
        full = np.flatnonzero(np.diff(cuts))
        edges = np.append(cuts[full], len(names))
        return pa.table(
            [
                pa.array(full, pa.int32()),
                pa.array(np.full(len(full), table["block"][0].as_py() if table.num_rows else 0), pa.int32()),
                pack(names, edges),
                pack(block.owners[heads], edges),
                pack(sizes.astype(np.int32), edges),
                pack(_gather(block.data, block.starts[heads], sizes), np.append(0, np.cumsum(sizes))[edges]),
            ],
            ["bin", "block", "names", "owners", "sizes", "content"],
        )

    return ask


def _repeats(length: int, batch_bytes: int):
    def answer(table: pa.Table) -> pa.Table:
        """Which strings of each run also start in a document before the run's own."""
        names, offsets = unpack(table["names"], np.uint64)
        owners, _ = unpack(table["owners"], np.int64)
        sizes, _ = unpack(table["sizes"], np.int32)
        content, _ = utf8(table["content"])
        sizes = sizes.astype(np.int64)
        ends = np.cumsum(sizes)
        counts = sizes - length + 1
        places = np.append(0, np.cumsum(counts))
        flags = np.zeros(places[-1], bool)
        order = np.argsort(names, kind="stable")
        loads = np.cumsum(sizes[order])
        edges = np.flatnonzero(np.append(True, names[order][1:] != names[order][:-1]))
        at = 0
        while at < len(order):
            # Whole names only, since equal strings share one.
            limit = int(np.searchsorted(loads, (loads[at - 1] if at else 0) + batch_bytes, side="right"))
            fits = edges[(edges > at) & (edges <= limit)] if limit < len(order) else np.array([len(order)])
            last = int(fits[-1]) if len(fits) else int(np.append(edges[edges > at], len(order))[0])
            runs = order[at:last]
            text = _gather(content, ends[runs] - sizes[runs], sizes[runs])
            starts = np.cumsum(sizes[runs]) - sizes[runs]
            within = np.arange(counts[runs].sum()) - np.repeat(np.cumsum(counts[runs]) - counts[runs], counts[runs])
            wanted = np.repeat(starts, counts[runs]) + within
            owner = np.zeros(len(text), np.int64)
            owner[wanted] = np.repeat(owners[runs], counts[runs])
            suffixes, same = sort_suffixes(text, wanted, length)
            first = np.flatnonzero(~same)
            earliest = np.minimum.reduceat(owner[suffixes], first)
            repeat = np.zeros(len(text), bool)
            repeat[suffixes] = np.repeat(earliest, np.diff(np.append(first, len(suffixes)))) < owner[suffixes]
            flags[np.repeat(places[runs], counts[runs]) + within] = repeat[wanted]
            at = last
        return _answers(table, np.diff(places[offsets]), flags)

    return answer


def _cut_out(length: int):
    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Remove the repeats from the documents of a block."""
        block = _Block(table, length)
        data, offsets = block.data, block.offsets
        depth = np.zeros(len(data) + 1, np.int32)
        kind = answers["kind"].to_numpy()
        if len(block.names):
            block.keep_shared(_joined_bits(answers.filter(pa.array(kind == 0))).reshape(-1, 2))
            repeat = _joined_bits(answers.filter(pa.array(kind == 1)))
            heads = block.heads
            places = np.append(0, np.cumsum(block.counts[heads]))
            later = block.owners > block.owners[heads][block.head_of]
            starts, counts = block.starts, block.counts
            np.add.at(depth, starts[later], 1)
            np.add.at(depth, starts[later] + counts[later] + length - 1, -1)
            # Elsewhere single strings of a run can be repeats.
            own = np.flatnonzero(~later)
            for low in range(0, len(own), _SLICE):
                runs = own[low : low + _SLICE]
                counted = counts[runs]
                within = np.arange(counted.sum()) - np.repeat(np.cumsum(counted) - counted, counted)
                hit = repeat[np.repeat(places[block.head_of[runs]], counted) + within]
                start = (np.repeat(starts[runs], counted) + within)[hit]
                # No two strings start at one place, but a start may be another's end.
                depth[start] += 1
                depth[start + length] -= 1
        removed = np.cumsum(depth[:-1], dtype=np.int32) > 0
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = removed[1:] != removed[:-1]
        edge[offsets] = True
        start = np.flatnonzero(edge)[:-1]
        end = np.flatnonzero(edge)[1:]
        cut_out = removed[start] if len(start) else np.zeros(0, bool)
        start, end = start[cut_out], end[cut_out]
        row = np.searchsorted(offsets[1:], start, side="right")
        left = offsets - np.append(0, np.cumsum(np.bincount(row, end - start, len(offsets) - 1).astype(np.int64)))
        spans = pa.StructArray.from_arrays([pa.array(start - offsets[row]), pa.array(end - offsets[row])], ["start", "end"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(offsets))), pa.int32()), spans)
        return pa.table([table["doc_id"], pa.array(np.diff(offsets)), pack(data[~removed], left), lists], ["doc_id", "n_bytes", "kept", "removed"])

    return finish


def remove_repeated_passages(docs: DataFrame, length: int = 50, block_bytes: int = 8 << 20, batch_bytes: int = 3 << 20) -> DataFrame:
    """Remove from each text the bytes covered by a string of ``length`` bytes that an earlier document holds.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are
    ignored.  Returns doc_id, n_bytes, kept (the remaining UTF-8 bytes, joined)
    and removed (maximal removed spans as byte offsets), one row per row of
    ``docs``.  Overlapping strings count, and all strings are judged on the
    input.  A null text counts as empty and is kept as an empty one.  A null
    id counts as later than any other.  Rows that share an id are the same
    document, so none of them is the other's repeat.  ``length`` is 32 at least.
    Suffix arrays are built over about ``batch_bytes`` at a time.
    """
    if length < 32:
        raise ValueError("length must be 32 at least")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = block_count(texts, "text", block_bytes)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    by_block = texts.groupBy("block")
    names = by_block.applyInArrow(_ask_names(length, blocks), _NAMES)
    shared = cut(names.groupBy("bin").applyInArrow(_shared_names(batch_bytes), _BITS), "shared-names")
    runs = by_block.cogroup(shared.groupBy("block")).applyInArrow(_ask_runs(length, blocks), _RUNS)
    repeats = cut(runs.groupBy("bin").applyInArrow(_repeats(length, batch_bytes), _BITS), "repeats")
    answers = shared.withColumn("kind", F.lit(0)).unionByName(repeats.withColumn("kind", F.lit(1)))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(_cut_out(length), _KEPT)
