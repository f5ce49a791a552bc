"""User-function operators: flat-map, grouped reduce, map/reduce and script map/reduce.

These are the extension points for logic that built-in expressions cannot state.
User functions run in Python workers over Arrow batches (``mapInArrow``), never
one Python call per JVM row, and every reduce can be preceded by a combiner so
that a key holding a large share of all rows arrives at its reducer as a few
partial results rather than as all of its rows.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import shutil
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _struct(df: DataFrame, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable], schema: str | StructType
                  ) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); it yields zero or more output tuples.

    One output row per yielded tuple, in ``schema``'s column order.  A function
    that yields exactly one tuple is a scalar UDF; one that yields none drops
    the row.  Runs per Arrow batch, with no shuffle.
    """
    st = _struct(df, schema)
    make = _batch_maker(st)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield make(o for rec in batch.to_pylist() for o in fn(rec))

    return df.mapInArrow(run, st)


def _batch_maker(schema: StructType) -> Callable[[Iterable], pa.RecordBatch]:
    """Turns output tuples into an Arrow batch of ``schema``; nulls and 64-bit integers stay exact."""
    arrow, names = to_arrow_schema(schema), schema.fieldNames()
    return lambda rows: pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=arrow)


def _combine_partition(key_cols: list[str], combine: Callable, schema: StructType, most_keys: int = 50_000):
    """A partition function applying ``combine`` per key.

    Partial results of up to ``most_keys`` keys are held; then they are passed on and
    a key that comes again starts a new one.
    """
    make, names = _batch_maker(schema), schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial: dict = {}
        for batch in batches:
            groups: dict = {}
            for row in batch.to_pylist():
                groups.setdefault(tuple(row[k] for k in key_cols), []).append(row)
            for key, rows in groups.items():
                partial[key] = [dict(zip(names, o)) for o in combine(key, partial.get(key, []) + rows)]
            if len(partial) > most_keys:
                yield make(tuple(r.values()) for rows in partial.values() for r in rows)
                partial = {}
        yield make(tuple(r.values()) for rows in partial.values() for r in rows)

    return run


def _reduce_sorted_partition(key_cols: list[str], reducer: Callable, schema: StructType,
                             flush_rows: int = 10_000):
    """A partition function that calls ``reducer`` once per run of equal keys.

    The partition arrives sorted by key, so each key's rows are contiguous.  The
    reducer gets them as a lazy iterator that reads Arrow batches as it goes, so
    a key with very many rows streams through the task instead of being held in
    memory; output is flushed every ``flush_rows`` rows.
    """
    make = _batch_maker(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for key, group in itertools.groupby(rows, key=lambda row: tuple(row[k] for k in key_cols)):
            out.extend(tuple(o) for o in reducer(key, group))
            if len(out) >= flush_rows:
                yield make(out)
                out = []
        yield make(out)

    return run


def reduce_groups(df: DataFrame, keys: list[str], reducer: Callable[[tuple, list[dict]], Iterable],
                  schema: str | StructType, combine: Callable | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Call ``reducer(key, rows)`` once per distinct key; it yields output tuples.

    ``key`` is a tuple of the key values and ``rows`` a one-pass iterator of the
    key's rows as dicts (like a Hadoop reducer's values), so a key with very many
    rows is streamed, never collected.  Rows are hash-partitioned by key and
    sorted within each partition, and the reducer is called once per run of
    equal keys.  ``combine`` (optional, with
    the input's columns as output) is applied per key inside each input
    partition first, like a map-side combiner: with an associative reducer such
    as a sum, a key then reaches its reducer as at most one partial row per input
    partition, however many rows it has.
    """
    out = _struct(df, schema)
    if combine is not None:
        df = df.mapInArrow(_combine_partition(keys, combine, df.schema), df.schema)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n, *keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(_reduce_sorted_partition(keys, reducer, out), out)


def map_reduce(df: DataFrame, mapper: Callable[[dict], Iterable], reducer: Callable,
               map_schema: str, reduce_schema: str, combiner: Callable | None = None) -> DataFrame:
    """Run a user ``mapper`` per row and a user ``reducer`` once per key (first column).

    The mapper yields (key, value) tuples; the reducer gets ``(key, values)`` and
    yields output tuples.  It is called once per key with all values.  A ``combiner``
    takes ``(key, values)`` too and yields (key, value) tuples; it may run on any part
    of a key's values before the shuffle, any number of times.
    """
    mapped = flat_map_rows(df, mapper, map_schema)
    key, value = mapped.columns[0], mapped.columns[1]

    def over_values(fn):
        return lambda k, rows: fn(k[0], (r[value] for r in rows))

    return reduce_groups(mapped, [key], over_values(reducer), reduce_schema,
                         combine=over_values(combiner) if combiner else None)


def _script_command(spark, script: str, interpreter: str | None) -> str:
    """Ship a script with ``addFile`` and return the command line that runs it.

    The shipped name holds a hash of the content, so scripts of the same name stay
    apart.  Executors fetch added files into their working directory, where the
    command runs; in local mode the one process keeps them in its own files folder.
    """
    with open(script, "rb") as file:
        name = f"{hashlib.sha256(file.read()).hexdigest()[:16]}-{os.path.basename(script)}"
    if name not in {os.path.basename(p) for p in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(shutil.copy(script, os.path.join(tempfile.mkdtemp(prefix="script-"), name)))
    if spark.sparkContext.master.startswith("local"):
        return f"{interpreter or sys.executable} {SparkFiles.get(name)}"
    return f"{interpreter or 'python3'} {name}"


def script_map_reduce(df: DataFrame, text: str, mapper_script: str, reducer_script: str,
                      value_type: str = "bigint", combine: bool = True,
                      interpreter: str | None = None) -> DataFrame:
    """Run line-oriented mapper and reducer scripts over column ``text``.

    The scripts are shipped to every executor with ``addFile`` and run with SQL
    ``TRANSFORM``.  The mapper reads one text per line on standard input and
    writes ``key TAB value`` lines; the reducer reads ``key TAB value`` lines
    grouped and sorted by key (``CLUSTER BY``) and writes ``key TAB value``.
    With ``combine`` the reducer also runs on each mapper partition, sorted
    locally (``SORT BY``), before the shuffle, as a Hadoop combiner would.
    """
    spark = df.sparkSession
    mapper = _script_command(spark, mapper_script, interpreter)
    reducer = _script_command(spark, reducer_script, interpreter)
    suffix = abs(hash((mapper_script, reducer_script, id(df)))) % 10**8
    src = f"script_input_{suffix}"
    df.select(F.col(text).alias("text")).createOrReplaceTempView(src)
    # A null mark that no text holds: the usual one, \\N, can be a word.
    tab = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' NULL DEFINED AS '\\u0001'"
    mapped = (f"SELECT TRANSFORM(text) {tab} USING '{mapper}' AS (key STRING, value STRING) {tab} "
              f"FROM {src}")
    if combine:
        mapped = (f"SELECT TRANSFORM(key, value) {tab} USING '{reducer}' "
                  f"AS (key STRING, value STRING) {tab} FROM ({mapped} SORT BY key)")
    final = (f"SELECT TRANSFORM(key, value) {tab} USING '{reducer}' "
             f"AS (key STRING, value {value_type}) {tab} FROM ({mapped} CLUSTER BY key)")
    return spark.sql(final)
