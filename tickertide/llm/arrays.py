"""Text columns as NumPy arrays: raw UTF-8 bytes, words and rolling hashes.

The helpers work on the buffers that Spark hands over as Arrow tables, so no
Python string is made per row.  A null text counts as an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# One random 64-bit value per byte value, so that the polynomial hash has no weak alphabets.
_BYTE_VALUES = np.random.default_rng(20240401).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; different values stay different."""
    values = values ^ (values >> U64(32))
    values *= U64(0xD6E8FEB86659FD93)
    values ^= values >> U64(32)
    values *= U64(0xD6E8FEB86659FD93)
    values ^= values >> U64(32)
    return values


def utf8(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in one array, and the n + 1 offsets of the rows in it."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    offsets = offsets.astype(np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Cut rows into successive (first, last + 1) slices of about ``size`` bytes; a longer row stands alone."""
    rows, first, slices = len(offsets) - 1, 0, []
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        slices.append((first, last))
        first = last
    return slices


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of the bytes, and the powers that shift a stretch back to position 0."""
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    powers[:] = _BASE_INVERSE
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return sums, powers


def stretch_hash(hashes: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from ``start`` to ``end``; equal stretches have equal hashes."""
    sums, back = hashes
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, and the n + 1 offsets of the rows among them.

    Words are runs of anything but space and the controls 9 to 13, or with
    ``letters_only`` runs of a-z and characters beyond ASCII.  A-Z count as
    a-z.  No word crosses a row.
    """
    rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    data = _LOWER[data]
    inside = (data > 127) | ((data > 96) & (data < 123)) if letters_only else (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = stretch_hash(prefix_hash(data), start, end)
    return hashes, np.searchsorted(start, offsets, side="left").astype(np.int64)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of distinct ``size``-word shingles, sorted, and the rows' offsets.

    A row with fewer words has its whole word sequence as its one shingle; a
    row without words has none.
    """
    rows, counts = len(offsets) - 1, np.diff(offsets)
    total = len(hashes)
    joined = hashes.copy()
    for step in range(1, size):
        joined[: total - step] = mix(joined[: total - step] * U64(3) + hashes[step:])
    owner = np.repeat(np.arange(rows), counts)
    full = np.arange(total) + size <= offsets[1:][owner]
    short = np.flatnonzero((counts > 0) & (counts < size))
    keys, owners = joined[full], owner[full]
    if len(short):
        whole = hashes[offsets[short]].copy()
        for step in range(1, size - 1):
            more = counts[short] > step
            whole[more] = mix(whole[more] * U64(3) + hashes[offsets[short[more]] + step])
        # The length keeps a short sequence apart from a full shingle.
        keys = np.concatenate([keys, mix(whole + counts[short].astype(np.uint64))])
        owners = np.concatenate([owners, short])
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[new], owners[new]
    return keys, np.searchsorted(owners, np.arange(rows + 1), side="left").astype(np.int64)


def pack(parts: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value per stretch of ``parts`` between successive ``cuts``."""
    width = parts.dtype.itemsize
    offsets = np.ascontiguousarray(cuts * width, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(parts))])


def unpack(column: pa.ChunkedArray | pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The values packed in a binary column, joined, and the rows' offsets among them."""
    data, offsets = utf8(column)
    return np.frombuffer(data.tobytes(), dtype), offsets // np.dtype(dtype).itemsize


def bin_cuts(keys: np.ndarray, bins: int) -> np.ndarray:
    """Where each of ``bins`` equal ranges of 64-bit hashes starts among the sorted keys, and the end."""
    share = (keys >> U64(32)) * U64(bins) >> U64(32)
    return np.searchsorted(share, np.arange(bins + 1, dtype=np.uint64))
