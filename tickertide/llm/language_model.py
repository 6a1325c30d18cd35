"""Score texts with a word-pair language model mixed by deleted interpolation.

The probability of a token mixes its share after the previous word, its share
in the corpus and an even share of the vocabulary.  The three weights depend on
how often the previous word was seen, in steps of a factor of two.  They are
learned by expectation-maximisation on held-out counts: each training document
is scored by the counts that remain once its own are deleted.

Counts cover the whole corpus and never pass through one place.  Blocks of
documents send their distinct tokens and pairs, as sorted hashes with counts,
to bins; each bin returns the corpus counts in the same order.  Tokens are
known by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.arrays import U64, bin_cuts, mix, pack, unpack, utf8, words
from tickertide.llm.work import block_count, cut

_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)
_STEPS = 8  # histogram cells for each factor of two of a probability
_NEVER = -(1 << 20)

_COUNTS = "bin int, block int, keys binary, counts binary"
_TOTALS = "bin int, block int, counts binary, high binary, tokens long, types long"
_CELLS = "level int, pair int, single int, n long"
_SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


class _Tokens:
    """The tokens of a block of documents, with each one's predecessor."""

    def __init__(self, table: pa.Table) -> None:
        self.trained = table["train"].combine_chunks().fill_null(False).to_numpy(zero_copy_only=False)
        hashes, offsets = words(*utf8(table["text"]))
        rows = len(offsets) - 1
        #: Each document ends in a token of its own.
        self.offsets = offsets + np.arange(rows + 1)
        tokens = np.full(len(hashes) + rows, _END, np.uint64)
        last = np.zeros(len(tokens), bool)
        last[self.offsets[1:] - 1] = True
        tokens[~last] = hashes
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[self.offsets[:-1]] = _START
        self.owner = np.repeat(np.arange(rows), np.diff(self.offsets))
        # Odd keys are tokens, even ones pairs.  The start of a document is counted to serve as a
        # predecessor, but is no token.
        pair = mix(mix(before * U64(3)) + tokens)
        self.keys = np.concatenate([mix(tokens) | U64(1), np.full(rows, _START << U64(8)), pair & ~U64(1)])
        self.owners = np.concatenate([self.owner, np.arange(rows), self.owner])
        self.size, self.rows = len(tokens), rows
        self.order = np.argsort(self.keys, kind="stable")
        ordered = self.keys[self.order]
        self.new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        self.distinct = ordered[self.new]

    def train_counts(self) -> np.ndarray:
        """How often the training documents of this block hold each distinct key."""
        held = self.trained[self.owners[self.order]]
        return np.add.reduceat(held.astype(np.int64), np.flatnonzero(self.new)) if len(self.distinct) else np.zeros(0, np.int64)

    def _spread(self, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values in key order as those of each token, of its predecessor and of the pair."""
        values = np.empty_like(ordered)
        values[self.order] = ordered
        single, start, pair = values[: self.size], values[self.size : self.size + self.rows], values[self.size + self.rows :]
        before = np.empty_like(single)
        before[1:] = single[:-1]
        before[self.offsets[:-1]] = start
        return single, before, pair

    def totals(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corpus counts of each token, its predecessor and the pair."""
        return self._spread(_read_counts(answers.sort_by("bin"))[np.cumsum(self.new) - 1])

    def own(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counts of the same within the token's own document."""
        owners = self.owners[self.order]
        new = self.new.copy()
        new[1:] |= owners[1:] != owners[:-1]
        first = np.flatnonzero(new)
        return self._spread(np.repeat(np.diff(np.append(first, len(new))), np.diff(np.append(first, len(new)))))


def _read_counts(answers: pa.Table) -> np.ndarray:
    """Counts from their lower halves and, where a bin has any beyond 32 bits, their upper halves."""
    low, offsets = unpack(answers["counts"], np.uint32)
    high, tops = unpack(answers["high"], np.uint32)
    counts = low.astype(np.int64)
    counts[np.repeat(np.diff(tops) > 0, np.diff(offsets))] += high.astype(np.int64) << 32
    return counts


def _level(seen: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(seen + 1.0)).astype(np.int64)


def _ask_counts(bins: int):
    def ask(table: pa.Table) -> pa.Table:
        tokens = _Tokens(table)
        cuts = bin_cuts(tokens.distinct, bins)
        full = np.flatnonzero(np.diff(cuts))
        edges = np.append(cuts[full], len(tokens.distinct))
        block = pa.array(np.full(len(full), table["block"][0].as_py()), pa.int32())
        columns = [pa.array(full, pa.int32()), block, pack(tokens.distinct, edges), pack(tokens.train_counts().astype(np.uint32), edges)]
        return pa.table(columns, ["bin", "block", "keys", "counts"])

    return ask


def _add_up(table: pa.Table) -> pa.Table:
    """The sum over all blocks of each key's counts, for each block that asked."""
    keys, offsets = unpack(table["keys"], np.uint64)
    counts, _ = unpack(table["counts"], np.uint32)
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    sums = np.add.reduceat(counts[order].astype(np.int64), first)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(sums, np.diff(np.append(first, len(keys))))
    high = (totals >> 32).astype(np.uint32)
    single = (ordered[first] & U64(1)).astype(bool)
    # The bin's own sums travel with its first row.
    tokens, types = np.zeros((2, table.num_rows), np.int64)
    tokens[0], types[0] = sums[single].sum(), (sums[single] > 0).sum()
    # Few bins have counts that need upper halves; the others send none.
    halves = [pack(totals.astype(np.uint32), offsets), pack(high, offsets if high.any() else np.zeros_like(offsets))]
    return pa.table([table["bin"], table["block"], *halves, pa.array(tokens), pa.array(types)], ["bin", "block", "counts", "high", "tokens", "types"])


def _cells(size: int):
    def count(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Tokens of training documents by predecessor frequency and rounded held-out shares."""
        tokens = _Tokens(table)
        seen = tokens.trained[tokens.owner]
        (single, before, pair), (own_single, own_before, own_pair) = ([x[seen] for x in y] for y in (tokens.totals(answers), tokens.own()))
        rest = size - np.diff(tokens.offsets)[tokens.owner[seen]]
        before = before - own_before
        with np.errstate(divide="ignore", invalid="ignore"):
            shares = [(pair - own_pair) / before, (single - own_single) / rest]
            rounded = [np.where(np.nan_to_num(x) > 0, np.round(_STEPS * np.log2(x)), _NEVER).astype(np.int64) for x in shares]
        code = np.sort((_level(before) << 50) + ((rounded[0] - _NEVER) << 25) + rounded[1] - _NEVER)
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
        code, n = code[first], np.diff(np.append(first, len(code)))
        columns = [code >> 50, ((code >> 25) & ((1 << 25) - 1)) + _NEVER, (code & ((1 << 25) - 1)) + _NEVER]
        return pa.table([*(pa.array(x, pa.int32()) for x in columns), pa.array(n, pa.int64())], ["level", "pair", "single", "n"])

    return count


def mixture_weights(cells: list[np.ndarray], types: int, rounds: int = 100) -> np.ndarray:
    """Weights of pair share, single share and even share for each level, by expectation-maximisation.

    ``cells`` lists, for each distinct combination, the level, the rounded logs
    of the pair share and the single share, and the number of tokens.
    """
    level, pair, single, n = cells
    shares = np.stack([np.where(x == _NEVER, 0.0, 2.0 ** (np.maximum(x, -1000) / _STEPS)) for x in (pair, single)] + [np.full(len(n), 1 / (types + 1))])
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds if len(n) else 0):
        parts = weights[level].T * shares
        parts *= n / parts.sum(0)
        sums = np.stack([np.bincount(level, part, 64) for part in parts], 1) + [1e-3, 1e-3, 1e-3]
        weights = sums / sums.sum(1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]  # nothing follows an unseen word
    return weights


def _score(size: int, types: int, weights: np.ndarray):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(table)
        single, before, pair = tokens.totals(answers)
        base = np.log10((single + 0.5) / (size + 0.5 * (types + 1)))
        mixed = weights[_level(before)]
        chance = mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * single / max(size, 1) + mixed[:, 2] / (types + 1)
        first = tokens.offsets[:-1]
        sums = [np.add.reduceat(x, first) for x in ((single > 0).astype(np.int64), base, np.log10(chance))]
        return pa.table([table["doc_id"], pa.array(tokens.trained), pa.array(np.diff(tokens.offsets)), *map(pa.array, sums)], ["doc_id", "trained", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, train: Column, block_bytes: int = 8 << 20) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``train`` holds.

    ``docs`` needs doc_id and text.  Tokens are the words, A-Z as a-z, and one
    end of text; a null text is just an end.  Returns doc_id, trained, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (single tokens
    with half a count added) and score (the mixed model).  A null ``train``
    counts as false.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), train.alias("train"))
    blocks = block_count(texts, "text", block_bytes)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int"))
    by_block = texts.groupBy("block")
    counts = by_block.applyInArrow(_ask_counts(blocks), _COUNTS)
    totals = cut(counts.groupBy("bin").applyInArrow(_add_up, _TOTALS), "token-counts")
    size, types = (x or 0 for x in totals.agg(F.sum("tokens"), F.sum("types")).first())
    both = by_block.cogroup(totals.groupBy("block"))
    # Rounded shares keep the table within a few cells for each factor of two, at any corpus size.
    cells = both.applyInArrow(_cells(size), _CELLS).groupBy("level", "pair", "single").agg(F.sum("n").alias("n"))
    cells = cut(cells, "held-out-counts").toArrow()
    weights = mixture_weights([cells[c].to_numpy() for c in ("level", "pair", "single", "n")], types)
    return both.applyInArrow(_score(size, types, weights), _SCORES).withColumn("train_tokens", F.lit(size).cast("long"))
