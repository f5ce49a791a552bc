"""Reading the food-review CSV files.

Each physical line is one record.  Fields are separated by commas and may be
double-quoted, with doubled inner quotes, so commas and quotes inside a quoted
field belong to it.  The parser is a handful of JVM regular expressions applied as
column expressions: it needs no Python worker and no shuffle, and it can tell a
line with nine fields from one with ten (which a schema-driven CSV reader cannot
when the last field is empty).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.rows import with_computed_once
from agora.functions.text import trim_whitespace
from agora.sources.corpus import file_name

PRODUCT_REVIEW_FIELDS = [
    ("Id", "bigint"), ("ProductId", "string"), ("UserId", "string"),
    ("ProfileName", "string"), ("HelpfulnessNumerator", "int"),
    ("HelpfulnessDenominator", "int"), ("Score", "int"), ("Time", "bigint"),
    ("Summary", "string"), ("Text", "string"),
]
PRODUCT_REVIEW_HEADER = ",".join(name for name, _ in PRODUCT_REVIEW_FIELDS)
PRODUCT_REVIEW_SCHEMA = ", ".join(f"{n} {t}" for n, t in PRODUCT_REVIEW_FIELDS)

# One CSV field: a quoted field with doubled inner quotes, or an unquoted field
# that does not start with a quote (possibly empty).  Possessive quantifiers keep
# the Java regex engine from backtracking (and recursing) on long texts.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'(?:[^,"][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
# Lines are matched with a comma put in front, so that every field, including an
# empty first one, is found as "comma, field" and no empty match can skip a comma.
CSV_LINE = f"^(?:,{_FIELD})++$"
CSV_FIELD = f",({_FIELD})"
# An integer: optional sign and decimal digits (after trimming).
INTEGER = r"^[+-]?[0-9]+$"


def read_product_review_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw CSV files to ``(file, line)``, one row per physical line."""
    return (spark.read.text(paths)
            .select(file_name().alias("file"), F.col("value").alias("line")))


def _unquote(field):
    quoted = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    value = F.when(field.startswith('"'), quoted).otherwise(field)
    return F.nullif(value, F.lit(""))


def csv_fields(line) -> "F.Column":
    """The unquoted fields of a CSV line as an array, or null when it is not well formed."""
    prefixed = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(prefixed, F.lit(CSV_FIELD), F.lit(1))
    return F.when(prefixed.rlike(CSV_LINE), F.transform(fields, _unquote))


def parse_product_reviews(lines: DataFrame, header: str = PRODUCT_REVIEW_HEADER
                          ) -> tuple[DataFrame, DataFrame]:
    """Split ``(file, line)`` rows into typed records and quarantined lines.

    Lines equal to the header are dropped wherever they occur.  A line that does
    not give exactly ten fields goes to the quarantine (``file, line``).  Empty
    fields become null, and numeric fields that are not integers after trimming
    become null.  Repeated lines stay repeated records.
    """
    body = lines.filter(F.col("line") != F.lit(header))
    parsed = with_computed_once(body, _f=csv_fields(F.col("line")))
    ok = F.coalesce(F.size("_f") == len(PRODUCT_REVIEW_FIELDS), F.lit(False))
    cols = []
    for i, (name, dtype) in enumerate(PRODUCT_REVIEW_FIELDS):
        v = F.get(F.col("_f"), i)
        if dtype != "string":
            t = trim_whitespace(v)
            v = F.when(t.rlike(INTEGER), t.try_cast(dtype))
        cols.append(v.alias(name))
    records = parsed.filter(ok).select(*cols)
    quarantine = parsed.filter(~ok).select("file", "line")
    return records, quarantine
