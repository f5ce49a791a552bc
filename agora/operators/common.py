"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from agora.session import fresh_output_dir


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: every task keeps only
    its own best ``k`` rows, so no full sort or single-task shuffle of the input
    happens; the ranking window then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def non_empty(col: str) -> Column:
    """Not null and not the empty string."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def present(df: DataFrame, col: str) -> Column:
    """True when ``col`` holds a value: not null, and for strings not empty, for
    numbers not zero (a zero rating or count marks a missing value in raw exports)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, StringType):
        return c.isNotNull() & (c != "")
    if isinstance(dtype, NumericType):
        return c.isNotNull() & (c != 0)
    return c.isNotNull()


def valid_records(df: DataFrame, required: list[str], keep: list[str] | None = None
                  ) -> DataFrame:
    """Rows of ``df`` whose ``required`` fields all hold a value (see :func:`present`).

    Returns the ``keep`` columns (default: the required ones).  A filter per
    column type, so it is pushed into the scan where the reader allows.
    """
    cond = F.lit(True)
    for col in required:
        cond = cond & present(df, col)
    return df.filter(cond).select(*(keep or required))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the session's shared folder, and read back.

    For tables that several later steps read: they are computed once, and a lost executor
    costs only another read.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
