"""Find and mask secrets with a trigram index in front of the regular expressions.

Any text that matches a pattern holds certain literal strings, and so their
trigrams.  Each pattern becomes a Boolean trigram query: an OR over its
alternatives of the AND of their trigrams.  The index lists, for each trigram
that some query names, the documents that hold it.  Intersecting these lists
leaves the candidates that the regular expression then verifies.  A pattern
without a mandatory trigram is run over every text.

Everything is a DataFrame operation.  An index entry is one row, so a trigram
that most documents hold is a long list in many partitions, not a large value.
"""

from __future__ import annotations

import re._parser as regex_tree
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.expressions import let, running, text_of

_MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: matches count if ``group`` has ``least`` characters at least."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


PATTERNS = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]+", least=20),
    # Runs of 24 or more are exactly the long ones among all runs.
    Pattern("hex", r"[0-9a-f]{24,}"),
    Pattern("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Pattern("code_host_token", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Pattern("chat_token", r"(xoxa|xoxb|xoxp|xoxr|xoxs)-[A-Za-z0-9-]{10,}"),
    Pattern("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Pattern("payment_key", r"(sk|rk)_live_[A-Za-z0-9]{16,}"),
    Pattern("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigram_query(regex: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which is whole in every match; None if there is no such query."""

    def follow(nodes, alternatives: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
        # An alternative is its literal stretches so far; the last one is still open.
        close = lambda them: {(*x, "") if x[-1] else x for x in them}
        for name, value in nodes:
            if name is regex_tree.LITERAL:
                alternatives = {(*x[:-1], x[-1] + chr(value).lower()) for x in alternatives}
            elif name is regex_tree.SUBPATTERN:
                alternatives = follow(value[3], alternatives)
            elif name is regex_tree.BRANCH:
                alternatives = set().union(*(follow(branch, alternatives) for branch in value[1]))
            elif name is regex_tree.MAX_REPEAT and value[1] == 1:
                alternatives = alternatives | follow(value[2], alternatives)
            elif name is regex_tree.MAX_REPEAT and value[0] > 0:
                alternatives = close(follow(value[2], alternatives))
            else:
                alternatives = close(alternatives)
            if len(alternatives) > _MOST_ALTERNATIVES:
                return {("",)}
        return alternatives

    queries = [frozenset(s[i : i + 3] for s in x for i in range(len(s) - 2)) for x in follow(regex_tree.parse(regex), {("",)})]
    return sorted(set(queries), key=sorted) if all(queries) else None


def _candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Per document id, the kinds whose trigram query it satisfies."""
    clauses = [(f"{kind}/{n}", kind, sorted(clause)) for kind, query in queries.items() for n, clause in enumerate(query)]
    trigrams = sorted({t for _, _, clause in clauses for t in clause})
    lower = F.lower(text_of("text"))
    held = let(lower, lambda text: F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams])))
    index = docs.select(F.explode(held).alias("trigram"), "doc_id")
    rows = [F.struct(*map(F.lit, (t, name, kind, len(clause)))) for name, kind, clause in clauses for t in clause]
    asked = docs.sparkSession.range(1).select(F.inline(F.array(*rows)).alias("trigram", "clause", "kind", "size"))
    met = (
        index.join(F.broadcast(asked), "trigram")  # a few rows for each pattern
        .groupBy("doc_id", "clause", "kind", "size")
        .agg(F.count_distinct("trigram").alias("found"))
        .where("found = size")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """The pattern's matches from left to right, as code points.

    Splitting at the pattern gives the stretches between matches, so the
    lengths of stretches and matches add up to the positions.
    """
    regex = F.lit(pattern.regex)
    matches = F.transform(
        F.arrays_zip(
            F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
            F.regexp_extract_all(text, regex, F.lit(pattern.group)).alias("value"),
            F.split(text, pattern.regex, -1).alias("gap"),
        ),
        lambda m: F.struct(
            F.char_length(m["whole"]).alias("size"), F.char_length(m["value"]).alias("value"), F.char_length(m["gap"]).alias("gap")
        ),
    )

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda m: m["gap"] + m["size"]), lambda a, b: a + b)
        spans = F.zip_with(
            found,
            ends,
            lambda m, end: F.when(
                m["value"] >= pattern.least,
                F.struct((end - m["size"]).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(pattern.kind).alias("kind")),
            ),
        )
        return F.array_compact(spans)

    # The last stretch has no match after it.
    return let(F.filter(matches, lambda m: m["size"].isNotNull()), placed)


def find_secrets(docs: DataFrame, patterns: tuple[Pattern, ...] = PATTERNS, column: str = "secrets") -> DataFrame:
    """Add ``column``: the spans (start, rank, end, kind) found in each text, by start, then pattern.

    Positions count code points and ends are exclusive.  Matches of one pattern
    do not overlap, those of different patterns may.  A null text counts as
    empty.  Rows that share a doc_id, null ones too, are candidates together
    but are searched one by one.
    """
    queries = {p.kind: trigram_query(p.regex) for p in patterns}
    candidates = _candidates(docs, {k: q for k, q in queries.items() if q})
    candidates = candidates.select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    joined = docs.drop(column).join(candidates, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    text = text_of("text")
    found = [
        F.when(F.array_contains("_kinds", p.kind) if queries[p.kind] else F.rlike(text, F.lit(p.regex)), _spans(text, p, rank)).otherwise(none)
        for rank, p in enumerate(patterns)
    ]
    return joined.withColumn(column, F.sort_array(F.concat(*found))).drop("_candidate", "_kinds")


def mask_secrets(docs: DataFrame, patterns: tuple[Pattern, ...] = PATTERNS, mask: str = "[secret]") -> DataFrame:
    """Replace each secret in ``text`` by ``mask``; overlapping ones share one.  Other texts stay as they are."""
    text = F.col("text")

    def masked(spans: Column) -> Column:
        reach = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))

        def joined(ends: Column) -> Column:
            before = lambda k: F.coalesce(F.get(ends, k - 1), F.lit(0))
            pieces = F.transform(
                spans,
                lambda s, k: F.when((k == 0) | (s["start"] >= before(k)), F.concat(F.substring(text, before(k) + 1, s["start"] - before(k)), F.lit(mask))).otherwise(""),
            )
            return F.concat(F.array_join(pieces, ""), F.substring(text, F.get(ends, F.size(ends) - 1) + 1, F.char_length(text)))

        return let(reach, joined)

    found = find_secrets(docs, patterns, "_secrets")
    return found.withColumn("text", F.when(F.size("_secrets") > 0, let(F.col("_secrets"), masked)).otherwise(text)).select(*docs.columns)
