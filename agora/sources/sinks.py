"""Writers: key/value part files, ordered single-file reports and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_key_values(df: DataFrame, path: str, key: str, value: str, mode: str = "error") -> None:
    """Write ``key TAB value`` lines as text part files, one per partition.

    The default mode refuses to write into an existing folder, so a finished
    result is never overwritten by accident.
    """
    (df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")))
       .write.mode(mode).text(path))


def write_report(df: DataFrame, path: str, line: str, order: list, mode: str = "error") -> None:
    """Write the ``line`` column as one text file, in ``order``.

    Meant for reports (rankings, summaries) whose size is bounded by their
    grouping keys: the rows meet in one task so the file is globally ordered.
    Refuses an existing folder unless ``mode`` says otherwise.
    """
    (df.repartition(1).sortWithinPartitions(*order).select(F.col(line).alias("value"))
       .write.mode(mode).text(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_report` back as ``(pos, line)``.

    A single text file is read in offset order, so the generated ids follow the
    line order; ``pos`` is 1-based.
    """
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("_id"),
                                         F.col("value").alias("line"))
    return lines.select(F.row_number().over(Window.orderBy("_id")).cast("int").alias("pos"), "line")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "error") -> None:
    """Write a Parquet table, optionally partitioned (for later partition pruning)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
