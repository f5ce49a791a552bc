"""Uniform shuffle of a table into shards of exact sizes.

The rows are cut into runs, the sources, and the shards into blocks.  A communication
matrix says how many rows of each source go to each block.  In a uniform shuffle its
rows follow a multivariate hypergeometric law, so it is drawn first, and every block
gets exactly its size.  Then each source deals its rows out in random order, the rows
move once, and every block puts its rows in random order.

No place holds the matrix.  The sources are halved again and again, and each halving
draws how many rows of each block come from the left half.  A task walks down to its own
source and so draws one row of the matrix, from seeds that name the halvings: all tasks
agree, and a task that runs again on another executor gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def draw_counts(random: np.random.Generator, counts: np.ndarray, take: int) -> np.ndarray:
    """How many of ``take`` items, drawn without replacement, are of each kind.

    Keeping each item with the same chance gives a uniform choice of about the right
    size.  The surplus, some square root of all items, is then drawn and taken back, which
    leaves a uniform choice of exactly ``take``.  This has no limit on the number of items.
    """
    total = int(counts.sum())
    if take in (0, total):
        return counts * (take > 0)
    taken = random.binomial(counts, take / total)
    surplus = int(taken.sum()) - take
    pool = np.cumsum(taken if surplus > 0 else counts - taken)
    items = random.choice(int(pool[-1]), abs(surplus), replace=False, shuffle=False)
    moved = np.bincount(np.searchsorted(pool, items, side="right"), minlength=len(counts))
    return taken - np.sign(surplus) * moved


def matrix_row(source: int, total: int, source_rows: int, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows that source number ``source`` sends to each block."""
    low, high, counts = 0, -(-total // source_rows), sizes
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_counts(np.random.default_rng([seed, low, high]), counts, (middle - low) * source_rows)
        if source < middle:
            high, counts = middle, left
        else:
            low, counts = middle, counts - left
    return counts


def block_sizes(total: int, shards: int, blocks: int) -> np.ndarray:
    """Rows of every block: shards differ by one row at most, and so do the blocks of a shard."""
    shard = total // shards + (np.arange(shards) < total % shards)
    ends = np.arange(blocks + 1) * shard[:, None] // blocks
    return np.diff(ends, axis=1).ravel()


def shuffle_into_shards(table: DataFrame, shards: int, *, seed: int = 0, block_rows: int = 16_384) -> DataFrame:
    """Every row of ``table`` with its ``shard`` (from 0) and ``slot`` in it (from 0, without gaps).

    Every order of the rows over shards and slots is equally likely; shards differ by one
    row at most.  ``table`` is a Parquet table as read, with any choice of its columns: a
    row is known by its file and its place there, so that its values, nulls and repeats
    don't matter.  Write any other table first; a filtered one raises ValueError.  Columns
    named ``shard`` or ``slot`` are replaced.  An empty table gives an empty one.

    A source and a block hold ``block_rows`` rows, which is what a task sorts at a time.
    Each task draws numbers in proportion to the count of blocks, so raise it with tables of
    many billions of rows.  The driver sees one number for each file.
    """
    place = table.metadataColumn("_metadata")
    files = sorted(table.select(place["file_path"].alias("file"), place["row_index"].alias("at"))
                   .groupBy("file").agg(F.count("*").alias("n"), (F.max("at") + 1).alias("length")).collect())
    if any(f.n != f.length for f in files):
        raise ValueError("rows of the table's files are missing or repeated: write the table first")
    total = sum(f.n for f in files)
    blocks = max(1, -(-total // (shards * block_rows)))
    starts, start = [], 0
    for f in files:
        starts.append((f.file, start))
        start += f.n

    def targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes, source, order = block_sizes(total, shards, blocks), -1, np.empty(0, np.int64)
        for batch in batches:
            places = batch.to_numpy(zero_copy_only=False)
            result = np.empty(len(places), np.int64)
            for wanted in np.unique(places // block_rows):
                if wanted != source:
                    source = int(wanted)
                    row = matrix_row(source, total, block_rows, sizes, seed)
                    order = np.random.default_rng([seed, source]).permutation(np.repeat(np.arange(len(row)), row))
                here = places // block_rows == source
                result[here] = order[places[here] % block_rows]
            yield pa.array(result)

    kept = [c for c in table.columns if c.lower() not in ("shard", "slot")]
    # One short row for each file; the driver holds the same list to read the table at all.
    first = F.broadcast(table.sparkSession.createDataFrame(starts, "file string, start bigint"))
    placed = (table.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
                           place["file_path"].alias("file"), place["row_index"].alias("at"))
              .join(first, "file").select("row", (F.col("start") + F.col("at")).alias("place")))
    dealt = placed.withColumn("block", F.arrow_udf(targets, "bigint")("place"))
    order = Window.partitionBy("block").orderBy(F.xxhash64("place", F.lit(seed)), "place")
    shard = F.expr(f"block div {blocks}")
    before = F.expr(f"(block % {blocks}) * ({total // shards} + if(block div {blocks} < {total % shards}, 1, 0)) div {blocks}")
    return (dealt.withColumn("number", F.row_number().over(order))
            .select("row.*", shard.cast("int").alias("shard"), (before + F.col("number") - 1).alias("slot")))

