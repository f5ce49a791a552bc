"""Output handling shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.session import fresh_output_dir


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a fresh folder under the session's shared folder."""
    return out_dir.rstrip("/") if out_dir else fresh_output_dir(spark, name)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    The written table cuts the lineage: later reads (reports, the caller's
    collect) do not recompute the job, and a lost executor costs only a re-read.
    """
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
