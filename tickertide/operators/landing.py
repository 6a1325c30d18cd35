"""Landing-line operators: strict parsing, quarantine and per-hour counts.

A landing line is valid when it is one JSON object whose fields are all
landing fields, with strings (or null) for the text fields, integers (or
null) for the counts and numbers (or null) for created_utc.  Absent fields
are null.  Blank lines are skipped: neither valid nor quarantined.

Parsing uses Spark's variant type, which keeps the JSON type of every value,
so "5", 5.5 and 5 are told apart without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.operators.common import spread
from tickertide.schemas import (
    LANDING,
    LANDING_COLUMNS,
    LANDING_COUNT_FIELDS,
    LANDING_NUMBER_FIELDS,
    LANDING_TEXT_FIELDS,
)

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Marker appended after each line before parsing, written with a JSON escape
# (the decoded value starts with the control character U+0001).
_MARKER_JSON = "\\u0001end-of-line"
_MARKER = "\u0001end-of-line"


def _field_type(v: Column, field: str) -> Column:
    """JSON type of one top-level field: null when absent, 'VOID' for a JSON null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of white space."""
    c = F.col(line) if isinstance(line, str) else line
    return c.isNull() | c.rlike(r"^[\p{IsWhite_Space}]*$")


def parse_landing(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_blank``, ``_valid`` and the nine typed landing fields to each line.

    The line must parse as exactly one JSON object (nothing but white space
    around it, no repeated key), with only known keys and the declared JSON
    type for each value.
    """
    line = F.col(line_col)
    # The line is parsed as the first element of a two-element array whose
    # second element is a fixed marker.  The variant parser ignores text after
    # a complete value, so the marker is what proves that nothing but white
    # space follows the object: "{...} }" or "{...}{...}" break the array.
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_MARKER_JSON}"]')))
    staged = spread(lines).select(*lines.columns, wrapped.alias("_w"))
    w = F.col("_w")
    whole = (F.variant_get(w, "$[1]", "string") == _MARKER) & F.variant_get(w, "$[2]", "variant").isNull()
    objects = staged.select(*lines.columns, F.when(whole, F.variant_get(w, "$[0]", "variant")).alias("_v"))
    vv = F.col("_v")
    keys = F.map_keys(F.try_variant_get(vv, "$", "map<string,variant>"))
    checks = [
        vv.isNotNull(),
        keys.isNotNull(),
        F.size(F.array_except(keys, F.array(*[F.lit(c) for c in LANDING_COLUMNS]))) == 0,
    ]
    for f in LANDING_TEXT_FIELDS:
        t = _field_type(vv, f)
        checks.append(t.isNull() | t.isin("STRING", "VOID"))
    for f in LANDING_COUNT_FIELDS:
        t = _field_type(vv, f)
        checks.append(t.isNull() | t.isin("VOID", *_INTEGER_TYPES))
    for f in LANDING_NUMBER_FIELDS:
        t = _field_type(vv, f)
        checks.append(t.isNull() | t.isin("VOID", "FLOAT", "DOUBLE", *_INTEGER_TYPES) | t.startswith("DECIMAL"))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & F.coalesce(c, F.lit(False))
    blank = is_blank(line)
    # Validity is computed once per line in a projection; the generator below
    # only refers to it.
    checked = objects.select(*lines.columns, "_v", blank.alias("_blank"), (~blank & valid).alias("_valid"))
    ok = F.col("_valid")
    fields = [F.when(ok, F.try_variant_get(vv, f"$.{f.name}", f.dataType.simpleString())).alias(f.name) for f in LANDING.fields]
    # The parsed values leave through a one-row generator: a later filter on
    # _valid then stays above it instead of being pushed below the projection,
    # where it would parse every line a second time.
    parsed = F.struct(F.col("_blank"), ok, *fields)
    return checked.select(*lines.columns, F.inline_outer(F.array(parsed)))


def valid_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The nine landing fields of each valid line, plus the ``keep`` columns of the line."""
    keep = keep if keep is not None else [c for c in lines.columns if c != "line"]
    parsed = parse_landing(lines)
    return parsed.where("_valid").select(*LANDING_COLUMNS, *keep)


def quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not valid landing records, unchanged."""
    parsed = parse_landing(lines)
    return parsed.where(~F.col("_blank") & ~F.col("_valid")).select(*lines.columns)


def landing_counts(lines: DataFrame) -> DataFrame:
    """Per landing hour: files, non-blank lines, valid records and distinct valid ids.

    One parse and one aggregation: Spark expands the two distinct counts so
    that (hour, file) and (hour, id) pairs are reduced on the map side
    before the final count per hour, and a hot id never lands whole in one
    task.
    """
    parsed = parse_landing(lines).select("ingest_date", "hour", "file_name", "_blank", "_valid", "id")
    return parsed.groupBy("ingest_date", "hour").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_if(~F.col("_blank")).alias("lines"),
        F.count_if(F.col("_valid")).alias("valid"),
        F.count_distinct(F.when(F.col("_valid"), F.col("id"))).alias("ids"),
    )
