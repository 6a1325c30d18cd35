"""Two-stage suffix sorting of byte arrays, to a fixed depth.

Of the suffixes asked for, only those smaller than their successor are sorted
directly.  The others are induced: buckets of equal first bytes are scanned in
order, and each suffix found there places its larger predecessor at the end of
the filled part of that one's own bucket.  Adjacent suffixes are then compared
for their common prefixes.
"""

from __future__ import annotations

import numpy as np

from tickertide.llm.arrays import U64


def _words(text: np.ndarray, spare: int) -> np.ndarray:
    """The eight bytes from each position as one big-endian number, zeros past the end."""
    wide = np.zeros(len(text) + spare + 8, np.uint64)
    wide[: len(text)] = text
    for step, shift in ((1, 8), (2, 16), (4, 32)):
        wide[:-step] = (wide[:-step] << U64(shift)) | wide[step:]
    return wide


def _sort_directly(wide: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes at least; only unsettled groups are sorted again."""
    if len(starts) < 2:
        return starts
    # The rest of each key numbers the suffixes.
    low = U64(24 if len(starts) <= 1 << 24 else 32)
    keys = ((wide[starts] >> low) << low) | np.arange(len(starts), dtype=np.uint64)
    keys.sort()
    starts = starts[(keys & ((U64(1) << low) - U64(1))).astype(np.int64)]
    prefix = keys >> low
    new = np.ones(len(starts), bool)
    new[1:] = prefix[1:] != prefix[:-1]
    done = 8 - int(low) // 8
    while done < depth:
        group = np.cumsum(new) - 1
        word = wide[starts + done]
        differs = np.zeros(len(starts), bool)
        differs[1:] = (word[1:] != word[:-1]) & ~new[1:]
        if differs.any():
            mixed = np.zeros(group[-1] + 1, bool)
            mixed[group[differs]] = True
            rows = np.flatnonzero(mixed[group])
            order = np.lexsort((word[rows], group[rows]))
            starts[rows] = starts[rows[order]]
            word[rows] = word[rows[order]]
            new[1:] |= word[1:] != word[:-1]
        done += 8
    return starts


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at the ``wanted`` positions and find neighbours with long common prefixes.

    Returns the positions in suffix order, and for each whether it shares its
    first ``depth`` bytes with the one before.  Order beyond ``depth`` bytes
    is arbitrary.
    """
    size = len(text)
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    wide = _words(text, depth + 8)
    # A suffix is larger than its successor if the next different byte is smaller than its first.
    heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    falls = np.append(text[heads[:-1]] > text[heads[1:]], False)
    larger = np.repeat(falls, np.diff(np.append(heads, size)))
    # Induction reaches a larger suffix from its successor, so the chain down to a smaller one is sorted too.
    member = np.zeros(size + 1, bool)
    member[wanted] = True
    edge = np.flatnonzero(member[:-1] & larger & ~member[1:])
    while len(edge):
        edge = edge + 1
        member[edge] = True
        edge = edge[larger[edge] & ~member[edge + 1]]
    direct = _sort_directly(wide, np.flatnonzero(member[:-1] & ~larger), depth)
    first_bytes = text[direct]
    cuts = np.searchsorted(first_bytes, np.arange(257))
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered: list[np.ndarray] = []
    for byte in range(256):
        front = np.concatenate(pending[byte]) if pending[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(front):
            bucket.append(front)
            front = front[front > 0] - 1
            front = front[member[front] & larger[front] & (text[front] == byte)]
        bucket.append(direct[cuts[byte] : cuts[byte + 1]])
        pending[byte] = []
        found = np.concatenate(bucket)
        ordered.append(found)
        before = found[found > 0] - 1
        before = before[member[before] & larger[before] & (text[before] > byte)]
        if len(before):
            heads = text[before]
            order = np.argsort(heads, kind="stable")
            before, heads = before[order], heads[order]
            edges = np.flatnonzero(np.append(True, heads[1:] != heads[:-1]))
            for start, end in zip(edges, np.append(edges[1:], len(heads)), strict=True):
                pending[heads[start]].append(before[start:end])
    order = np.concatenate(ordered)
    asked = np.zeros(size, bool)
    asked[wanted] = True
    order = order[asked[order]]
    same = np.zeros(len(order), bool)
    pairs = np.arange(1, len(order))
    for offset in [*range(0, depth - 7, 8), depth - 8]:
        pairs = pairs[wide[order[pairs] + offset] == wide[order[pairs - 1] + offset]]
    same[pairs] = True
    return order, same
