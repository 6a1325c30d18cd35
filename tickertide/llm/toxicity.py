"""Toxicity scores from a factorisation machine over hashed terms.

Each term has a weight and a short vector.  A text's score adds the weights of
its distinct terms and the dot products of their vectors over all pairs, so a
pair of terms can count for more than both alone, as an insult next to a group
does.  Terms are known by 64-bit hashes of lower-cased words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.arrays import pack, row_slices, unpack, utf8, words

_SLICE = 1 << 20
_ROWS, _TILE = 1000, 1000  # texts and terms whose pairs are counted at once


@dataclass(frozen=True)
class FactorMachine:
    """A fitted model: terms in hash order, their weights and vectors, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def scores(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities of rows given as sets of term hashes."""
        if not len(self.terms):
            return np.full(len(offsets) - 1, _sigmoid(self.bias))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        places = np.append(0, np.cumsum(known))[offsets]
        return _sigmoid(_margins(self.weights, self.vectors, self.bias, at[known], places)[0])


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margins(weights, vectors, bias, terms, offsets) -> tuple[np.ndarray, np.ndarray]:
    """Each row's score before the logistic function, and the sum of its vectors."""

    def sums(values: np.ndarray) -> np.ndarray:
        total = np.zeros((len(values) + 1, *values.shape[1:]))
        np.cumsum(values, axis=0, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]]

    rows = vectors[terms]
    mean = sums(rows)
    return bias + sums(weights[terms]) + 0.5 * ((mean**2).sum(1) - sums((rows**2).sum(1))), mean


def _term_sets(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The distinct terms of whole texts, in slices of rows."""
    data, offsets = utf8(table.column("text"))
    for first, last in row_slices(offsets, _SLICE):
        low = offsets[first]
        terms, places = words(data[low : offsets[last]], offsets[first : last + 1] - low, letters_only=True)
        owner = np.repeat(np.arange(last - first), np.diff(places))
        order = np.lexsort((terms, owner))
        terms, owner = terms[order], owner[order]
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
        yield first, last, terms[new], np.searchsorted(owner[new], np.arange(last - first + 1))


def _toxic_together(terms: np.ndarray, owner: np.ndarray, labels: np.ndarray, texts: np.ndarray, toxic: np.ndarray, least_toxic: int, least_evidence: float) -> np.ndarray:
    """Which terms have a partner with which they are toxic far more often than either is at all.

    ``terms`` numbers the terms of the texts in ``owner``; ``texts`` and
    ``toxic`` count each term's texts and toxic texts.
    """
    able = toxic >= least_toxic
    number, share = np.cumsum(able) - 1, (toxic[able] / texts[able]).astype(np.float32)
    found = np.zeros(len(share), bool)
    kept = able[terms]
    at, owner = number[terms[kept]], owner[kept]
    cuts = np.searchsorted(owner, np.arange(0, len(labels) + _ROWS, _ROWS))
    for low in range(0, len(share), _TILE):
        tile = share[low : low + _TILE, None]
        both, bad = np.zeros((2, len(tile), len(share) - low), np.float32)
        for k, (first, last) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            has = np.zeros((min(_ROWS, len(labels) - k * _ROWS), len(share)), np.float32)
            has[owner[first:last] - k * _ROWS, at[first:last]] = 1
            has = has[:, low:]
            both += has[:, :_TILE].T @ has
            has = has[labels[k * _ROWS : k * _ROWS + len(has)] == 1]
            bad += has[:, :_TILE].T @ has
        usual = np.maximum(tile, share[low:])
        strong = (bad >= least_toxic) & (bad - usual * both >= least_evidence * np.sqrt(usual * (1 - usual) * both + 1e-3))
        found[low : low + _TILE] |= strong.any(1)
        found[low:] |= strong.any(0)
    able[able] = found
    return able


def fit(terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray, factors: int = 4, least_texts: int = 4, least_evidence: float = 4.0, least_toxic_pairs: int = 8, least_pair_evidence: float = 8.0, passes: int = 30, decay: float = 5e-5) -> FactorMachine:
    """Fit a model to rows of term hashes with labels 0 and 1.

    Rows with equal terms count once.  Terms in fewer than ``least_texts`` of
    them are left out, and so are terms whose labels stay within
    ``least_evidence`` standard errors of the overall share, unless they belong
    to a pair that is toxic in ``least_toxic_pairs`` texts at least and
    ``least_pair_evidence`` standard errors more often than its terms are.
    """
    owner = np.repeat(np.arange(len(labels)), np.diff(offsets))
    marks = np.zeros(len(labels), np.uint64)
    np.add.at(marks, owner, terms)
    _, rows = np.unique(np.stack([marks, np.diff(offsets).astype(np.uint64), labels.astype(np.uint64)], 1), axis=0, return_index=True)
    chosen = np.zeros(len(labels), bool)
    chosen[rows] = True
    vocabulary, at, texts = np.unique(terms[chosen[owner]], return_inverse=True, return_counts=True)
    share = labels[rows].mean() if len(rows) else 0.0
    toxic = np.bincount(at, labels[owner[chosen[owner]]], len(vocabulary))
    # Standard scores of how often the label is 1 where the term occurs.
    evidence = np.abs(toxic - share * texts) / np.sqrt(share * (1 - share) * texts + 1e-9)
    together = _toxic_together(at, owner[chosen[owner]], labels, texts, toxic, least_toxic_pairs, least_pair_evidence)
    common = (texts >= least_texts) & ((evidence >= least_evidence) | together)
    number = np.cumsum(common) - 1
    owner = owner[chosen[owner]][common[at]]
    at = number[at[common[at]]]
    vocabulary = vocabulary[common]
    places = np.searchsorted(owner, np.arange(len(labels) + 1))
    random = np.random.default_rng(7)
    weights, vectors = np.zeros(len(vocabulary)), random.normal(0, 0.01, (len(vocabulary), factors))
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    seen_w, seen_v, seen_b = np.full(len(vocabulary), 1e-6), np.full((len(vocabulary), factors), 1e-6), 1e-6
    for _ in range(passes if len(vocabulary) else 0):
        for batch in np.array_split(random.permutation(rows), max(1, len(rows) // 128)):
            counts = places[batch + 1] - places[batch]
            ends = np.cumsum(counts)
            pick = np.repeat(places[batch] - (ends - counts), counts) + np.arange(ends[-1])
            here, edges = at[pick], np.append(0, ends)
            margin, mean = _margins(weights, vectors, bias, here, edges)
            error = (_sigmoid(margin) - labels[batch]) / len(batch)
            each = np.repeat(error, counts)
            used, slot = np.unique(here, return_inverse=True)
            slope = np.bincount(slot, each, len(used)) + decay * weights[used]
            seen_w[used] += slope**2
            weights[used] -= 0.3 * slope / np.sqrt(seen_w[used])
            pull = np.repeat(mean * error[:, None], counts, axis=0) - vectors[here] * each[:, None]
            bend = np.stack([np.bincount(slot, pull[:, f], len(used)) for f in range(factors)], 1) + 10 * decay * vectors[used]
            seen_v[used] += bend**2
            vectors[used] -= 0.02 * bend / np.sqrt(seen_v[used])
            seen_b += error.sum() ** 2
            bias -= 0.1 * error.sum() / np.sqrt(seen_b)
    return FactorMachine(vocabulary, weights, vectors, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> FactorMachine:
    """Fit the model to labelled documents.

    ``labels`` has doc_id and toxic.  At most ``most_rows`` labelled documents
    are used, chosen by a hash of the id; only their term hashes reach the
    driver.  Rows with a null label are ignored.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    turn = F.xxhash64(F.lit("toxicity"), "doc_id")
    chosen = known.orderBy(turn, "doc_id").limit(most_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, terms, places in _term_sets(batch):
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, last - first), pack(terms, places)], ["toxic", "terms"])

    rows = texts.mapInArrow(term_sets, "toxic int, terms binary").toArrow()
    if not rows.num_rows:
        return FactorMachine(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, 1)), -3.0)
    terms, offsets = unpack(rows["terms"], np.uint64)
    return fit(terms, offsets, rows["toxic"].to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, model: FactorMachine, column: str = "toxicity") -> DataFrame:
    """Add ``column``, from 0 to 1, to every row of ``docs``; only ``text`` is looked at, and all of it.

    A null or empty text scores what the model says of a text without known terms.
    """
    docs = docs.drop(column)
    names = docs.columns
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, last, terms, places in _term_sets(batch):
                scores[first:last] = model.scores(terms, places)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, column])

    return docs.mapInArrow(scored, f"{fields}, `{column}` double")
