"""Reading plain-text corpora and key/value text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.rows import with_computed_once
from agora.functions.text import trim_whitespace

# An optional minus and decimal digits; the 64-bit range is checked by the cast.
INTEGER = r"^-?[0-9]+$"


def file_name() -> Column:
    """The name, as written, of the file that a row was read from.

    Spark gives it as part of a URL, where a space is ``%20`` but a plus sign is itself.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_text_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files (a file, a folder or a glob) to ``(source, text)``.

    Lines end at LF, CR LF or CR; everything else in them is kept.
    """
    return spark.read.text(paths).select(file_name().alias("source"), F.col("value").alias("text"))


def read_key_value_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw ``key TAB value`` text files to a ``line`` column."""
    return spark.read.text(paths).select(F.col("value").alias("line"))


def parse_key_values(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``key TAB integer`` lines into ``(key, value)`` rows and quarantined lines.

    A line splits at its first tab; the value, with outer white space removed,
    must be an optional minus and digits that fit 64 bits.  An empty key is
    valid.  Returns ``(pairs, quarantine)``; the quarantine keeps the line text.
    """
    parts = F.split(F.col("line"), "\t", 2)
    raw_value = trim_whitespace(F.get(parts, 1))
    value = F.when(raw_value.rlike(INTEGER), raw_value.try_cast("bigint"))
    parsed = with_computed_once(lines.select(F.col(line_col).alias("line")), key=F.get(parts, 0),
                                value=value, _has_tab=F.size(parts) == 2)
    ok = F.col("_has_tab") & F.col("value").isNotNull()
    return (parsed.filter(ok).select("key", "value"),
            parsed.filter(~ok).select("line"))
