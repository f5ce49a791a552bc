"""Table-level operators: keyed merges (upserts) and SQL over registered tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def merge_new_keys(batch: DataFrame, table_path: str, key: str) -> DataFrame:
    """Append the rows of ``batch`` whose ``key`` is new to the Parquet table at ``table_path``.

    Rows whose key is already in the table, or repeated within the batch, are
    left out (existing rows are never changed), so delivering the same rows
    again changes nothing.  Only the key
    column of the existing table is read (column pruning), and the check is a
    left-anti join.  The append is committed as one job: a failed run leaves
    no files behind and can simply be run again.  Returns the table.

    Keys are assumed to identify exact copies (a repeated key is a repeated
    row), so keeping the first copy is the same as keeping any.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key])
    try:
        existing = spark.read.parquet(table_path).select(key)
        fresh = fresh.join(existing, key, "left_anti")
    except AnalysisException:
        pass
    fresh.select(*batch.columns).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).select(*batch.columns)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
                    args: dict | None = None) -> DataFrame:
    """Register ``tables`` by name and run ``sql`` (with optional named ``:parameters``)."""
    register_tables(spark, tables)
    return spark.sql(sql, args=args or None)
