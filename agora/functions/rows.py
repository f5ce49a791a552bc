"""Row-level helpers for parsing jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` to ``df``, each evaluated exactly once per row.

    Catalyst pushes a filter through a projection by substituting the projected
    expressions into the condition, so filtering on a parsed value re-runs the
    parse in the filter (and below any exchange meant to spread the work).
    Values produced by a generator cannot be substituted: here the new columns
    come from a one-element ``inline`` generator, so each parse runs once and a
    later filter on its result stays above it.
    """
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
