"""Near-duplicate documents by banded MinHash, odd sketches and exact confirmation.

1. Each text becomes a set of word shingles, its MinHash samples and an odd
   sketch: a bitmap in which every sample flips one bit.  The samples that two
   sets share cancel out, so the bits left in the XOR of two sketches tell how
   similar the sets are.
2. Equal sets are one node from here on, however many copies there are.
3. Nodes that agree in a band of samples share a bucket.  Every node is
   compared with the smallest one of its buckets.  Sketches discard pairs that
   are clearly apart; the others are confirmed on the full shingle sets.
4. Where a bucket is still in several components, the sketches of its nodes
   outside the largest one are compared with all others, in blocks of bounded size.
5. Components that come close in this way form a family.  Only the nodes that
   came close are compared on their full sets.

A group of n near copies thus costs about n comparisons, and no link between
different components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.arrays import U64, mix, row_slices, shingles, utf8, words
from tickertide.llm.components import connected_components
from tickertide.llm.work import Slot, arrow_batches, cut

BANDS, ROWS = 24, 4  # two sets of similarity 0.8 share no band once in 300,000 pairs
_SKETCH_WORDS = 8  # of 64 bits
_BLOCK = 256  # nodes of a family compared at once
_PAIRS = 16  # pairs of blocks handed over at once
_COLUMNS = 8192  # shingles compared at once
_SLICE = 1 << 20
_FACTORS = np.random.default_rng(99).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | U64(1)

_SIGNATURE = "doc_id long, n_shingles long, set_key long, bands array<long>, sketch array<long>"


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The shingle sets of whole texts, in slices of rows."""
    data, offsets = utf8(batch.column("text"))
    for first, last in row_slices(offsets, _SLICE):
        low = offsets[first]
        hashes, places = words(data[low : offsets[last]], offsets[first : last + 1] - low)
        yield first, last, *shingles(hashes, places, size)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _signatures(size: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, keys, places in _sets(batch, size):
                counts = np.diff(places)
                full = np.flatnonzero(counts)
                samples = np.zeros((len(full), BANDS * ROWS), np.uint64)
                if len(full):
                    for n, factor in enumerate(_FACTORS):
                        samples[:, n] = np.minimum.reduceat(keys * factor, places[full])
                bands = np.zeros((len(full), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * U64(3) + samples[:, row::ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                bits = mix(samples + np.arange(BANDS * ROWS, dtype=np.uint64)) % U64(64 * _SKETCH_WORDS)
                sketch = np.zeros((len(full), _SKETCH_WORDS), np.uint64)
                rows = np.arange(len(full))
                for n in range(BANDS * ROWS):
                    sketch[rows, (bits[:, n] >> U64(6)).astype(np.int64)] ^= U64(1) << (bits[:, n] & U64(63))
                key = np.zeros(last - first, np.uint64)
                if len(full):
                    key[full] = mix(np.add.reduceat(mix(keys), places[full]))
                present = np.append(0, np.cumsum(counts > 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(counts),
                        pa.array(key.view(np.int64)),
                        _lists(bands.ravel(), present * BANDS),
                        _lists(sketch.ravel(), present * _SKETCH_WORDS),
                    ],
                    ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
                )

    return signed


def _shingle_sets(size: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, keys, places in _sets(batch, size):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), _lists(keys, places)], ["doc_id", "shingles"])

    return listed


def _most_odd_bits(percent: int) -> int:
    """The largest XOR count that sets of similarity ``percent`` may show, with wide room for chance."""
    samples, bits = BANDS * ROWS, 64 * _SKETCH_WORDS
    similarity = percent / 100
    apart = samples * (1 - similarity) + 6 * np.sqrt(samples * similarity * (1 - similarity))
    return int(np.ceil(bits / 2 * (1 - np.exp(-4 * min(apart, samples) / bits)) + 6))


def _odd_bits(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int, room: Slot) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = cut(pairs, "candidate-pairs")
    # Written down, so that Spark knows their size and moves the texts only if there are many.
    asked = cut(pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct(), "asked-nodes")
    found = texts.join(asked, F.col("doc_id") == F.col("id"), "left_semi")
    found = room.write(found.mapInArrow(_shingle_sets(size), "doc_id long, shingles array<long>"))
    one, two = (found.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    both = pairs.join(one, "a").join(two, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = both.select("a", "b", (F.size("set_a") + F.size("set_b")).alias("sizes"), shared.alias("shared"))
    return cut(both.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b"), "confirmed-links")


def _facing_blocks(rows: DataFrame, room: Slot) -> DataFrame:
    """Pairs of blocks (one, two) in which all nodes of a group meet that are in different components.

    ``rows`` has group, node, component and what else is to travel.  The nodes of
    a group's largest component have blocks of their own, which never meet each
    other, so a group that is nearly one component takes little work.
    """
    carried = [c for c in rows.columns if c != "group"]
    parts = rows.groupBy("group", "component").count()
    shape = parts.groupBy("group").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.max("count").alias("inside"), F.sum("count").alias("members")
    )
    rows = rows.join(shape.where("members > inside"), "group")
    first = F.ceil(F.col("inside") / _BLOCK)  # of the blocks outside the main component
    others, hashed = F.ceil((F.col("members") - F.col("inside")) / _BLOCK), F.xxhash64("node")
    block = F.when(F.col("component") == F.col("main"), F.pmod(hashed, first)).otherwise(first + F.pmod(hashed, others))
    blocks = rows.groupBy("group", block.alias("block"), first.alias("first")).agg(F.collect_list(F.struct(*carried)).alias("one"))
    blocks = room.write(blocks)
    sent = blocks.where("block >= first").select("group", "one", F.explode(F.sequence(F.lit(0), "block")).alias("facing"))
    return sent.join(blocks.select("group", F.col("block").alias("facing"), F.col("one").alias("two")), ["group", "facing"]).select("one", "two")


def _close_nodes(fields: list[pa.Array], most: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of nodes in two blocks that have close sketches and different components."""
    groups = [each.field("component").to_numpy() for each in fields]
    marks = [each.field("sketch").flatten().to_numpy().reshape(-1, _SKETCH_WORDS).view(np.uint64) for each in fields]
    odd = np.zeros((len(groups[0]), len(groups[1])), np.int64)
    for word in range(_SKETCH_WORDS):
        odd += np.bitwise_count(marks[0][:, None, word] ^ marks[1][None, :, word])
    return np.nonzero((odd <= most) & (groups[0][:, None] != groups[1][None, :]))


def _rooted(pairs: np.ndarray) -> np.ndarray:
    """Each member of the pairs (2 x n) beside the smallest one it is connected to."""
    members, at = np.unique(pairs, return_inverse=True)
    a, b = at.reshape(pairs.shape)
    root = np.arange(len(members))
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if np.array_equal(after, root):
            return np.stack([members, members[root]])
        root = after


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """The fields of both blocks of each pair."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield [batch.column(name)[row].values for name in ("one", "two")]


def _folded(parts: Iterator[np.ndarray], fold: Callable[[np.ndarray], np.ndarray], rows: int) -> np.ndarray:
    """``fold`` of all parts side by side, taken each time they have grown to twice what it left."""
    kept, left, size = [np.zeros((rows, 0), np.int64)], 1 << 16, 0
    for part in parts:
        kept.append(part)
        size += part.shape[1]
        if size > 2 * left:
            kept = [fold(np.concatenate(kept, axis=1))]
            size = kept[0].shape[1]
            left = max(left, size)
    return fold(np.concatenate(kept, axis=1))


def _tied_nodes(rows: np.ndarray) -> np.ndarray:
    """Each node once, with its component and the smallest one that this is connected to by the rows (node, component, other)."""
    ties = _rooted(rows[1:])
    _, first = np.unique(rows[0], return_index=True)
    node, component, _ = rows[:, first]
    return np.stack([node, component, ties[1][np.searchsorted(ties[0], component)]])


def _close_across(most: int):
    def close(fields: list[pa.Array]) -> np.ndarray:
        at = _close_nodes(fields, most)
        node, component = ([each.field(name).to_numpy()[n] for each, n in zip(fields, at)] for name in ("node", "component"))
        return np.stack([np.concatenate(node), np.concatenate(component), np.concatenate(component[::-1])])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every node with a close one in another component, and the smallest component that its own is tied to in this way."""
        found = _folded(map(close, _block_pairs(batches)), _tied_nodes, 3)
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in found], ["node", "component", "other"])

    return compare


def _shared_counts(one: np.ndarray, one_offsets: np.ndarray, two: np.ndarray, two_offsets: np.ndarray) -> np.ndarray:
    """How many shingles each set of one block shares with each of the other."""
    common = np.intersect1d(one, two)
    shared = np.zeros((len(one_offsets) - 1, len(two_offsets) - 1), np.float32)
    for first in range(0, len(common), _COLUMNS):
        some = common[first : first + _COLUMNS]
        sides = []
        for values, offsets in ((one, one_offsets), (two, two_offsets)):
            at = np.minimum(np.searchsorted(some, values), len(some) - 1)
            hit = some[at] == values
            side = np.zeros((len(offsets) - 1, len(some)), np.float32)
            side[np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[hit], at[hit]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared.astype(np.int64)


def _linked_across(most: int, percent: int):
    def linked(fields: list[pa.Array]) -> np.ndarray:
        a, b = _close_nodes(fields, most)
        if len(a):
            sets = [each.field("shingles") for each in fields]
            offsets = [each.offsets.to_numpy().astype(np.int64) for each in sets]
            offsets = [each - each[0] for each in offsets]
            shared = _shared_counts(sets[0].flatten().to_numpy(), offsets[0], sets[1].flatten().to_numpy(), offsets[1])[a, b]
            enough = 100 * shared >= percent * (np.diff(offsets[0])[a] + np.diff(offsets[1])[b] - shared)
            a, b = a[enough], b[enough]
        return np.stack([each.field("component").to_numpy()[at] for each, at in zip(fields, (a, b))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each component with confirmed links to others, and the smallest one that they lead to."""
        found = _folded(map(linked, _block_pairs(batches)), _rooted, 2)
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in found], ["a", "b"])

    return compare


def _links_across(members: DataFrame, nodes: DataFrame, components: DataFrame, texts: DataFrame, size: int, percent: int, room: Slot) -> DataFrame | None:
    """Links between components that the comparison with the leaders did not find, as pairs of components; None if no sketches are close.

    Nodes meet in their buckets by sketch alone.  Full sets are fetched only for
    nodes whose sketch is close to one of another component.
    """
    most = _most_odd_bits(percent)
    known = F.coalesce("component", "doc_id").alias("component")
    # In a bucket of two, the leader has already met the other.
    crowded = members.where("members > 2").join(components, F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", known)
    mixed = crowded.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = crowded.join(mixed, "band", "left_semi").join(nodes.select("doc_id", "sketch"), "doc_id")
    rows = rows.select(F.col("band").alias("group"), F.col("doc_id").alias("node"), "component", "sketch")
    close = _facing_blocks(rows, room).mapInArrow(_close_across(most), "node long, component long, other long")
    with arrow_batches(texts.sparkSession, _PAIRS):
        close = cut(close.distinct(), "close-nodes")
    if close.isEmpty():
        return None
    families = connected_components(close.select(F.col("component").alias("a"), F.col("other").alias("b")))
    families = families.select(F.col("node").alias("component"), F.col("component").alias("group"))
    wanted = cut(close.select("node", "component").distinct().join(families, "component"), "asked-nodes")
    asked = wanted.join(nodes.select(F.col("doc_id").alias("node"), "sketch"), "node")
    sets = texts.join(wanted, F.col("doc_id") == F.col("node"), "left_semi").mapInArrow(_shingle_sets(size), "doc_id long, shingles array<long>")
    whole = asked.join(sets, F.col("doc_id") == F.col("node")).drop("doc_id")
    found = _facing_blocks(whole, room).mapInArrow(_linked_across(most, percent), "a long, b long")
    with arrow_batches(texts.sparkSession, _PAIRS):
        return cut(found, "links-across")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    Two documents are linked if their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of ``percent`` / 100 or more.  A-Z count
    as a-z.  A text with fewer words is one shingle; one without words, or null,
    is linked with nothing.  ``docs`` needs doc_id and text; rows with a null id
    stand alone, with a null component.  Rows that share an id are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut(texts.mapInArrow(_signatures(shingle_words), _SIGNATURE), "signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    sets = known.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = cut(known.select("doc_id", "bands", "sketch").join(sets, F.col("doc_id") == F.col("node"), "left_semi").dropDuplicates(["doc_id"]), "nodes")

    placed = nodes.select("doc_id", F.explode("bands").alias("band"))
    leaders = placed.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = cut(placed.join(leaders, "band"), "bucket-members")
    pairs = members.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    sketches = nodes.select("doc_id", "sketch")
    most = _most_odd_bits(percent)
    one, two = (sketches.select(F.col("doc_id").alias(n), F.col("sketch").alias(f"sketch_{n}")) for n in "ab")
    close = pairs.join(one, "a").join(two, "b").where(_odd_bits(F.col("sketch_a"), F.col("sketch_b")) <= most).select("a", "b")
    # The largest intermediate tables follow each other in one place.
    room = Slot(docs.sparkSession, "sets")
    components = cut(connected_components(_confirmed(close, texts, shingle_words, percent, room)), "components")
    more = _links_across(members, nodes, components, texts, shingle_words, percent, room)
    room.clear()

    copies = sets.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    if more is not None:
        joined = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        copies = copies.join(joined, "component", "left").select("set_key", F.coalesce("joined", "component").alias("component"))
    whole = signed.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
    return whole.join(copies, "set_key", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
