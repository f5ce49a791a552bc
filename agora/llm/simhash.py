"""Near-duplicate documents by SimHash, compared on bit planes.

Fingerprints are spread over overlapping groups that agree on some of their bits, so
that any two within the radius meet in one of them.  A group is compared 8 documents to
the byte: the fingerprints lie in memory bit by bit (one plane per bit), bitwise counters
add up the differing planes, and a comparison is abandoned as soon as every pair of it
has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.common import LOWER_ASCII, as_bytes, cut_lineage
from agora.llm.components import connected_components

BITS = 64
# A group with more fingerprints than this is split into tiles that are compared pairwise.
TILE_ROWS = 16_384


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included; 0 without words."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-width] + 1)).tolist()
    grams = map(joined.__getitem__, map(slice, starts, ends[width - 1:].tolist()))
    counts, total = np.zeros(BITS, np.int64), len(starts)
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), grams)
    while len(block := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        counts += np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Fingerprint column (bigint) of a text column; null counts as an empty text."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in as_bytes(texts)], np.uint64)
            yield pa.array(prints.view(np.int64))

    return F.arrow_udf(run, "bigint").asNondeterministic()(text)


def near_pairs(group: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of one group whose fingerprints differ in ``radius`` bits or fewer.

    Rows must be sorted by group.  Each round compares every row with the one ``lag``
    places further on, for all groups at once.
    """
    rows, lag = np.arange(len(group)), 0
    planes: list[np.ndarray] = []
    size = np.repeat(n := np.unique(group, return_counts=True)[1], n)
    rows, size = rows[size > 1], size[size > 1]
    packed = 0
    while len(rows):
        lag += 1
        live = size > lag
        if not live.any():
            return
        if not packed or live.sum() < packed / 2:
            rows, size = rows[live], size[live]
            bits = np.unpackbits(prints[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).T
            # One copy of the planes for each shift within a byte.
            planes = [np.packbits(np.pad(bits[:, s:], ((0, 0), (0, s + 8))), axis=1) for s in range(8)]
            packed, grouped = len(rows), group[rows]
        step, shift = divmod(lag, 8)
        left, right = planes[0], planes[shift][:, step:]
        same = np.packbits(grouped[:-lag] == grouped[lag:])
        width = len(same)
        far = _farther(left[:, :width], right[:, :width], same, radius)
        first = np.flatnonzero(np.unpackbits(same & ~far, count=len(rows) - lag))
        if len(first):
            yield rows[first], rows[first + lag]


def _farther(left: np.ndarray, right: np.ndarray, same: np.ndarray, radius: int) -> np.ndarray:
    """Bits set where the columns of two sets of planes differ in more than ``radius`` planes."""
    counters = [np.zeros_like(same) for _ in range(radius.bit_length())]
    over = np.zeros_like(same)
    for plane in range(0, BITS, 2):
        one, two = left[plane] ^ right[plane], left[plane + 1] ^ right[plane + 1]
        if not counters:
            over |= one | two
        else:
            # A carry-save step adds two planes to the lowest counter at once.
            half = counters[0] ^ one
            carry = (counters[0] & one) | (half & two)
            counters[0] = half ^ two
            for k in range(1, len(counters)):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
        if plane % 8 == 6:
            far = over | _above(counters, radius)
            if not (same & ~far).any():
                return far
            over = far
    return over


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray | int:
    """Where the number held by the counters (lowest bit first) is more than ``radius``."""
    more, equal = 0, 0xFF
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            more, equal = more | (equal & counters[k]), equal & ~counters[k]
    return more


def spanning_links(group: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each row to the first row of its connected part, as index pairs."""
    root = np.arange(len(group))
    for i, j in near_pairs(group, prints, radius):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    joined = np.flatnonzero(root != np.arange(len(root)))
    return joined, root[joined]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of every group of a partition sorted by group."""
    def links(part: np.ndarray) -> pa.RecordBatch:
        a, b = spanning_links(part[0], part[1].view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(part[2][a]), pa.array(part[2][b])], ["a", "b"])

    rest = np.empty((3, 0), np.int64)
    for batch in batches:
        rest = np.concatenate((rest, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
        last = np.searchsorted(rest[0], rest[0, -1]) if rest.shape[1] else 0
        if last:
            yield links(rest[:, :last])
            rest = rest[:, last:].copy()
    if rest.shape[1]:
        yield links(rest)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = 4, radius: int = 4, blocks: int = 6) -> DataFrame:
    """Fingerprint and connected group of every document.

    Two documents are linked when their fingerprints differ in at most ``radius`` bits;
    documents without words have fingerprint 0 and are linked alike.  Returns one row per
    input row: the id, ``fingerprint`` (bigint) and ``component_id``, the smallest id that
    can be reached over links.  Rows with a null id get their fingerprint and the group of
    the documents like them (null if no document with an id is).

    The 64 bits are cut into ``blocks`` blocks.  At least ``blocks - radius`` of them are
    equal in two linked fingerprints, so distinct fingerprints meet under a key made of
    that many blocks: more blocks give longer keys, smaller groups and more copies.
    """
    if not radius < blocks <= BITS:
        raise ValueError("blocks must be more than radius and at most 64")
    prints = cut_lineage(docs.select(F.col(id_col).cast("bigint").alias("id"),
                                     simhash(text_col, shingle_words).alias("fingerprint")))
    groups = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    masks = [sum(((1 << int(edges[b + 1] - edges[b])) - 1) << int(edges[b]) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = groups.select("id", "fingerprint", F.explode(F.array(
        *(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))).alias("key"))
    large = (keyed.groupBy("key").count().where(F.col("count") > TILE_ROWS)
             .select("key", F.ceil(F.col("count") / TILE_ROWS).alias("tiles")))
    tile = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.coalesce("tiles", F.lit(1)))
    split = (keyed.join(large, "key", "left").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)))
             .select(F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("key"),
                     "fingerprint", "id"))
    links = (split.repartition("key").sortWithinPartitions("key")
             .mapInArrow(partial(_compare, radius=radius), "a bigint, b bigint"))
    reach = connected_components(links)
    members = (groups.join(reach, groups["id"] == reach["node"], "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(members, "fingerprint", "left")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without near duplicates: the smallest id of each group stays.

    Columns and rows are otherwise unchanged.  Rows with a null id can't stand for a group
    or be named as a copy, and stay; rows that share an id are kept or dropped together.
    """
    copies = (near_duplicates(docs, id_col, text_col, **settings).groupBy(id_col)
              .agg(F.min("component_id").alias("__first")).where(f"__first < {id_col}").select(id_col))
    return docs.join(copies, id_col, "left_anti").select(docs.columns)
