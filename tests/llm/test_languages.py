"""Language recognition on held-out texts of made-up languages."""

import numpy as np
from pyspark.sql import functions as F

from tickertide.llm.languages import _ngrams, fit_languages, predict_languages

_SYLLABLES = {"aa": "ka ti mo ne su".split(), "bb": "ró łu ża szy cię".split(), "cc": "th er ing ou st".split()}


def _text(random, language, words):
    return " ".join("".join(random.choice(_SYLLABLES[language], random.integers(2, 5))) for _ in range(words))


def test_held_out_texts(spark):
    random = np.random.default_rng(7)
    names = [["aa", "aa", "bb", "cc"][i % 4] for i in range(800)]
    rows = [(i, _text(random, lang, int(random.integers(2, 40))), lang) for i, lang in enumerate(names)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 34 --", "cc"), (903, rows[1][1], None), (904, _text(random, "bb", 30_000), "bb"), (905, "Ω", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, language string").withColumn("certainty", F.lit("x"))
    known = docs.select("text", F.col("language").alias("lang")).where("doc_id % 3 > 0")
    told = {row.doc_id: row for row in predict_languages(docs, fit_languages(known)).collect()}
    assert len(told) == len(rows + odd) and all(0 <= row.certainty <= 1 for row in told.values())
    right = [told[i].language == names[i] for i in range(0, 800, 3)]
    assert np.mean(right) > 0.98
    assert [told[i].language for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "aa", "bb"]
    assert told[905].language in _SYLLABLES and told[900].certainty == 0
    assert predict_languages(docs.limit(0), fit_languages(known)).count() == 0
    assert fit_languages(known.limit(0)) is None
    assert {row.language for row in predict_languages(docs, None).collect()} == {"und"}


def test_ngrams_are_a_set_for_each_text():
    texts = [b"Aba  1ba", b"", "ż".encode()]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    grams, places = _ngrams(data, offsets)
    want = [{"a", "b", " ", "ab", "ba", "a ", " b", "aba", "ba ", "a b", " ba"}, set(), {b"\xc5", b"\xbc", b"\xc5\xbc"}]
    for n, expected in enumerate(want):
        own = {(int(key >> 32) + 1, int(key & (2**32 - 1))) for key in grams[places[n] : places[n + 1]].tolist()}
        as_bytes = [each.encode() if isinstance(each, str) else each for each in expected]
        assert own == {(len(each), int.from_bytes(each, "big")) for each in as_bytes}
