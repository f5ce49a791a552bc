"""Reading JSON-lines files (one JSON object per line), such as raw review exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from agora.functions.rows import with_computed_once
from agora.functions.text import is_blank
from agora.sources.corpus import file_name
from agora.sources.tables import SCHEMAS

CORRUPT = "_corrupt_record"


def read_json_records(spark: SparkSession, paths: str | list[str], schema: str | None = None,
                      table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files with a declared schema into ``(records, quarantine)``.

    The schema is ``schema`` (a DDL string) or the declared schema of ``table``
    (for example ``"reviews"``); with neither, Spark infers one, which costs an
    extra pass over the files.  Files are read as text lines split across tasks;
    see :func:`parse_json_lines` for the parsing rules.
    """
    ddl = schema or (SCHEMAS[table] if table else None)
    fields = StructType.fromDDL(ddl) if ddl else spark.read.json(paths).schema
    lines = spark.read.text(paths).select(file_name().alias("file"),
                                          F.col("value").alias("line"))
    return parse_json_lines(lines, fields)


def parse_json_lines(lines: DataFrame, schema: StructType | str) -> tuple[DataFrame, DataFrame]:
    """Parse ``(file, line)`` rows holding one JSON object each into ``(records, quarantine)``.

    Fields missing from an object are null and fields not in the schema are
    ignored.  Blank lines are skipped.  Lines that are not JSON objects, or whose
    values do not fit the schema's types, go to the quarantine as ``(file,
    line)`` instead of failing the job.  Each line is parsed once.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    fields = [f for f in fields if f.name != CORRUPT]
    with_corrupt = StructType([*fields, StructField(CORRUPT, StringType())])
    parsed = with_computed_once(lines.filter(~is_blank(F.col("line"))), _rec=F.from_json(
        "line", with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}))
    bad = F.col(f"_rec.{CORRUPT}").isNotNull() | F.col("_rec").isNull()
    records = parsed.filter(~bad).select(*[F.col(f"_rec.{f.name}").alias(f.name) for f in fields])
    quarantine = parsed.filter(bad).select("file", "line")
    return records, quarantine
