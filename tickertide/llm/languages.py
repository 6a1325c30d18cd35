"""The language of a text, told from the byte n-grams that occur in it.

The similarity of two texts is a blended-spectrum presence kernel: how many
different n-grams of one to three bytes both hold, in relation to how many each
holds.  A few texts of each language serve as landmarks (Nyström's method): a text is
described by its similarity to each of them.  One ridge regression per
language on these similarities tells that language from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.arrays import U64, pack, row_slices, unpack, utf8
from tickertide.llm.work import cut

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_LONGEST = 3  # bytes of an n-gram; its length and bytes take 34 bits of a key, which leaves room for 4
_SLICE = 1 << 19  # bytes of text taken apart at once
_PARTS = 64  # of a language, when texts to learn from are chosen
_CELLS = 1 << 23  # cells of a presence matrix
_RIDGE = 1e-4

# ASCII letters become small ones; every other ASCII byte separates words.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[byte for byte in range(128) if not chr(byte).isalpha()]] = 32


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of each text as numbers, ascending, and the texts' offsets among them."""
    rows = len(offsets) - 1
    data = _LETTERS[data]
    # A run of separators counts as one.
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    offsets = np.append(0, np.cumsum(keep))[offsets]
    data = data[keep].astype(np.uint64)
    text = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(offsets))
    keys, gram = [], np.zeros(len(data), np.uint64)
    for size in range(1, _LONGEST + 1):
        gram = (gram[: len(data) - size + 1] << U64(8)) | data[size - 1 :] if len(data) >= size else gram[:0]
        inside = text[: len(gram)] == text[size - 1 :][: len(gram)]
        keys.append((text[: len(gram)] << U64(34) | U64(size - 1) << U64(32) | gram)[inside])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return keys & U64((1 << 34) - 1), np.searchsorted(keys >> U64(34), np.arange(rows + 1, dtype=np.uint64))


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks and weights; ``vocabulary`` holds the n-grams of all landmarks, ascending."""

    languages: list[str]
    vocabulary: np.ndarray
    landmarks: np.ndarray  # n-grams x landmarks: 1 where the landmark holds the n-gram
    weights: np.ndarray  # landmarks x languages
    bias: np.ndarray

    def similarities(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The kernel between texts and landmarks, one matrix product for each block of texts."""
        norms = np.sqrt(np.maximum(np.diff(offsets), 1))[:, None] * np.sqrt(self.landmarks.sum(axis=0, dtype=np.float64))
        shared = np.zeros(norms.shape, np.float32)
        block = max(1, _CELLS // max(1, len(self.vocabulary)))
        landmarks = self.landmarks.astype(np.float32)
        for first in range(0, len(shared), block):
            borders = offsets[first : first + block + 1]
            own = grams[borders[0] : borders[-1]]
            at = np.minimum(np.searchsorted(self.vocabulary, own), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == own
            present = np.zeros((len(borders) - 1, len(self.vocabulary)), np.float32)
            present[np.repeat(np.arange(len(borders) - 1), np.diff(borders))[known], at[known]] = 1
            shared[first : first + block] = present @ landmarks
        return shared / norms


def _gram_slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The n-grams of whole texts, in slices of rows."""
    data, offsets = utf8(batch.column("text"))
    for first, last in row_slices(offsets, _SLICE):
        yield first, last, *_ngrams(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, grams, offsets in _gram_slices(batch):
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, last - first), pack(grams, offsets)], ["lang", "grams"])


def _sample(labelled: DataFrame, texts_per_language: int, longest: int) -> DataFrame:
    """The texts to learn from: lang, place (from 1) and text."""
    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = known.where(F.col("lang").isNotNull() & (F.octet_length("text") <= longest) & F.col("text").rlike(_LETTER))
    known = known.withColumn("hash", F.xxhash64("text", F.lit("sample")))
    # Rows are chosen by their hashes alone, first within parts of a language, so that a large one is spread.
    chosen = known.select("lang", "hash").distinct()
    for groups in (["lang", F.pmod("hash", F.lit(_PARTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy("hash"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= texts_per_language)
    # Few rows: a bounded number for each language.
    sample = known.join(F.broadcast(chosen), ["lang", "hash"])
    return cut(sample.groupBy("lang", "place").agg(F.min("text").alias("text")), "language-sample")


def fit_languages(labelled: DataFrame, texts_per_language: int = 300, landmarks_per_language: int = 16, longest: int = 20_000) -> LanguageModel | None:
    """Learn to tell the languages of ``labelled`` (text, lang) apart; None if there is nothing to learn from.

    Of each language at most ``texts_per_language`` whole texts of up to
    ``longest`` bytes are used, those with the smallest hashes; the first
    ``landmarks_per_language`` are landmarks.  Only the n-grams of the landmarks and
    the similarities of the other texts to them reach the driver.  Rows without
    a language or a letter are left out, and equal texts count once.
    """
    sample = _sample(labelled, texts_per_language, longest)
    marks = sample.where(F.col("place") <= landmarks_per_language).orderBy("lang", "place").mapInArrow(_gram_sets, "lang string, grams binary").toArrow()
    if not marks.num_rows:
        return None
    grams, offsets = unpack(marks["grams"], np.uint64)
    vocabulary = np.unique(grams)
    landmarks = np.zeros((len(vocabulary), marks.num_rows), np.uint8)
    landmarks[np.searchsorted(vocabulary, grams), np.repeat(np.arange(marks.num_rows), np.diff(offsets))] = 1
    languages = sorted(set(marks["lang"].to_pylist()))
    model = LanguageModel(languages, vocabulary, landmarks, np.zeros((marks.num_rows, len(languages))), np.zeros(len(languages)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, grams, offsets in _gram_slices(batch):
                kernel = model.similarities(grams, offsets)
                rows = pack(kernel.ravel(), np.arange(len(kernel) + 1) * kernel.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, last - first), rows], ["lang", "kernel"])

    rows = sample.orderBy("lang", "place").mapInArrow(compared, "lang string, kernel binary").toArrow()
    kernel = unpack(rows["kernel"], np.float64)[0].reshape(-1, marks.num_rows)
    return _regressed(model, model.similarities(grams, offsets), kernel, np.array(rows["lang"].to_pylist(), object))


def _regressed(model: LanguageModel, among: np.ndarray, kernel: np.ndarray, names: np.ndarray) -> LanguageModel:
    """Kernel ridge regression in the space that the landmarks span: 1 for a language's own texts, 0 for the rest.

    ``among`` holds the landmarks' similarities to each other, ``kernel`` those of the texts to the landmarks.
    """
    values, vectors = np.linalg.eigh(among)
    strong = values > 1e-8 * values[-1]
    onto = vectors[:, strong] / np.sqrt(values[strong])
    targets = (names[:, None] == np.array(model.languages, object)).astype(np.float64)
    # Languages weigh alike, however many texts each has.
    weight = (targets / targets.sum(axis=0)).sum(axis=1, keepdims=True) / len(model.languages)
    features = kernel @ onto
    centre, aim = (weight * features).sum(axis=0), (weight * targets).sum(axis=0)
    features, targets = features - centre, targets - aim
    inner = features.T @ (weight * features) + _RIDGE * np.eye(features.shape[1])
    weights = np.linalg.solve(inner, features.T @ (weight * targets))
    return replace(model, weights=onto @ weights, bias=aim - centre @ weights)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``language`` and ``certainty``, from 0 to 1, to every row of ``docs``; all of ``text`` is looked at, and nothing else.

    A text that is null or has no letter gets ``und`` and 0, as do all texts
    without a model.  Columns of these two names are replaced.
    """
    docs = docs.drop("language", "certainty")
    if model is None:
        return docs.withColumns({"language": F.lit(UNDETERMINED), "certainty": F.lit(0.0)})
    names, languages = docs.columns, np.array(model.languages, object)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, certainty = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, last, grams, offsets in _gram_slices(batch):
                outcome = model.similarities(grams, offsets) @ model.weights + model.bias
                best[first:last], certainty[first:last] = outcome.argmax(axis=1), outcome.max(axis=1)
            added = [pa.array(languages[best], pa.string()), pa.array(np.clip(certainty, 0, 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, "language", "certainty"])

    told = docs.mapInArrow(scored, f"{fields}, language string, certainty double")
    lettered = F.coalesce(F.col("text").rlike(_LETTER), F.lit(False))
    return told.withColumns(
        {"language": F.when(lettered, F.col("language")).otherwise(UNDETERMINED), "certainty": F.when(lettered, F.col("certainty")).otherwise(0.0)}
    )
