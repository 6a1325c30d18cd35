"""Quality rules for documents: a table of thresholds compiled into one projection.

Every measure is a ratio or count of the whole text, written with Spark's own
functions, so a scan evaluates all rules at once without Python and without a
shuffle.  The word-window measures sort each text's window hashes inside the
row; only texts with a repeat pay for locating it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.expressions import WORD, let, text_of

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish, counted in lower case only.
STOP_WORDS = (
    "the of and to in a is that it for on with as are was be this by from at or an "
    "der die das und ist in zu den mit von des dem nicht ein eine als auch "
    "le la les de des et en un une est que pour dans qui par "
    "el los las y del por con se su para"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` is from ``least`` to ``most``; an open end is None."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Texts that pass all of these are kept.
RULES = (
    Rule("n_words", least=10),
    Rule("repeat_word_share", most=0.20),
    Rule("mean_word_length", least=2, most=16),
    Rule("symbol_share", most=0.03),
    Rule("stop_word_share", most=0.90),
    Rule("echo_word_share", most=0.25),
    Rule("duplicate_line_share", most=0.60),
)


def _repeat_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""

    def located(places: Column) -> Column:
        repeated = F.filter(
            places,
            lambda p, k: (F.get(places, k - 1)["hash"] == p["hash"]) | (F.get(places, k + 1)["hash"] == p["hash"]),
        )
        starts = F.sort_array(F.transform(repeated, lambda p: p["at"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    return let(
        windows,
        lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w),
            let(F.sort_array(F.transform(w, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))), located),
        ).otherwise(F.lit(0)),
    )


def _word_measures(words: Column) -> Column:
    """Counts that need the text word by word."""

    stop_words = [F.xxhash64(F.lit(w)) for w in sorted(set(STOP_WORDS))]

    def counted(words: Column) -> Column:
        return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: measures(words, hashes))

    def measures(words: Column, hashes: Column) -> Column:
        size = F.size(hashes)
        starts = F.when(size >= WINDOW, F.sequence(F.lit(0), size - WINDOW)).otherwise(F.array().cast("array<int>"))
        windows = F.transform(starts, lambda k: F.xxhash64(*[F.get(hashes, k + step) for step in range(WINDOW)]))
        return F.struct(
            size.cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeat_words(windows).cast("long").alias("n_repeat_words"),
            F.size(F.filter(hashes, lambda h, k: F.coalesce(F.get(hashes, k - 1) == h, F.lit(False)))).alias("n_echo_words"),
            F.size(F.filter(hashes, lambda h: h.isin(*stop_words))).alias("n_stop_words"),
        )

    return let(words, counted)


def measure(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures of each text, the names of the rules it fails, and ``kept``.

    Words are runs of anything but white space; lines are split at line feeds
    and count if they hold a word.  A null or empty text has no words, so its
    shares are 0 and it fails the length rule.  The column ``quality`` is
    replaced if ``docs`` already has one.
    """
    text = text_of("text")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    measured = docs.withColumn(
        "quality",
        let(
            F.struct(
                _word_measures(words).alias("words"),
                F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
                let(F.transform(lines, lambda line: F.xxhash64(line)), lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            ),
            lambda m: _verdict(m, rules),
        ),
    )
    return measured


def _verdict(m: Column, rules: tuple[Rule, ...]) -> Column:
    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    words = m["words"]
    measures = {
        "n_words": words["n_words"],
        "word_chars": words["word_chars"],
        "n_symbols": m["n_symbols"],
        "n_dup_lines": m["lines"]["dup"].cast("long"),
        "n_repeat_words": words["n_repeat_words"],
        "repeat_word_share": share(words["n_repeat_words"], words["n_words"]),
        "mean_word_length": share(words["word_chars"], words["n_words"]),
        "symbol_share": share(m["n_symbols"], words["word_chars"]),
        "stop_word_share": share(words["n_stop_words"], words["n_words"]),
        "echo_word_share": share(words["n_echo_words"], words["n_words"]),
        "duplicate_line_share": share(m["lines"]["dup"], m["lines"]["n"]),
    }
    failed = []
    for rule in rules:
        value = measures[rule.measure]
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        failed.append(F.when(outside, F.lit(rule.measure)))
    return F.struct(*[v.alias(k) for k, v in measures.items()], F.array_compact(F.array(*failed)).alias("failed"))
