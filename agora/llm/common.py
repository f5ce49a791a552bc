"""Helpers shared by the text operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans._io import materialize
from agora.session import fresh_output_dir, shared_dir

# Bytes A-Z to a-z, all others unchanged.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Delete the files of shuffles that no table needs any more.

    Spark does so when the driver collects garbage, which a driver with little to do may not
    come to before disks are full.
    """
    gc.collect()  # references from Python keep a table's plan alive
    spark.sparkContext._jvm.System.gc()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that computes a table once and keeps it, compressed, until the block ends.

    What leaves the block must not read these tables any more.
    """
    folder, kept = fresh_output_dir(spark, "scratch"), count()

    def keep(df: DataFrame) -> DataFrame:
        table = materialize(spark, df, f"{folder}/{next(kept)}")
        free_shuffles(spark)
        return table

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checksum_rest(key: Column | str, modulus: int) -> Column:
    """CRC-32 of the key as text, modulo ``modulus``: the repeatable training split."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % F.lit(modulus)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is an empty one."""
    return [b or b"" for b in texts.cast(pa.binary()).to_pylist()]


def slices(array: pa.Array, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes`` each, one value at least."""
    per_value = max(1, array.nbytes // max(1, len(array)))
    step = max(1, max_bytes // per_value)
    for start in range(0, len(array), step):
        yield array.slice(start, step)


def with_struct(df: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """``df`` with the fields of a struct column added.

    An input column of the same name as a field is replaced.
    """
    taken = {f.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in dict.fromkeys(df.columns) if c.lower() not in taken]
    return df.select(*kept, result.alias("__result")).select(
        *kept, *(F.col(f"__result.{f}").alias(f) for f in fields))
