"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of every ``window`` consecutive hashes the
smallest is kept, the rightmost of equal ones.  Two texts that share a passage of
``gram + window - 1`` characters therefore share a fingerprint, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from agora.llm.common import slices

BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit polynomial hash of every run of ``gram`` codes, built up by doubling."""
    total, done = np.zeros(0, np.uint64), 0
    block, size, factor = codes.astype(np.uint64) + np.uint64(1), 1, BASE
    while True:
        if gram & size:
            total = total[:len(block) - done] * factor + block[done:] if done else block
            done += size
        if done == gram:
            return ((total ^ total >> np.uint64(29)) * BASE >> np.uint64(32)).astype(np.int64)
        block, factor, size = block[:-size] * factor + block[size:], np.square(factor[None])[0], size * 2


def winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes and the positions of their first characters.

    A text shorter than ``gram`` is one gram; an empty one has no hashes.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gram = min(gram, len(codes))
    grams = len(codes) - gram + 1
    window = min(window, grams)
    picked = []
    for start in range(0, grams - window + 1, CHUNK):
        hashes = gram_hashes(codes[start:start + CHUNK + window + gram - 2], gram)
        # The place counts down in the low bits, so the least value is the rightmost of equal hashes.
        least = hashes << 21 | (1 << 21) - 1 - np.arange(len(hashes))
        size = 1
        while size < window:
            step = min(size, window - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        places = start + (1 << 21) - 1 - (least & (1 << 21) - 1)
        fresh = np.concatenate(([True], places[1:] != places[:-1]))
        picked.append((least[fresh] >> 21, places[fresh]))
    values, places = (np.concatenate(p) for p in zip(*picked))
    fresh = np.concatenate(([True], places[1:] != places[:-1]))
    return values[fresh], places[fresh]


def fingerprint(text: Column | str, *, gram: int = 12, window: int = 36) -> Column:
    """Struct column of ``hashes`` and ``positions`` of a text column.

    Positions count code points from 0.  Null and empty texts have empty fingerprints;
    equal texts have equal ones.
    """
    def prints(texts: pa.Array) -> pa.Array:
        found = [winnow(t or "", gram, window) for t in texts.to_pylist()]
        offsets = pa.array(np.cumsum([0, *(len(h) for h, _ in found)]), pa.int32())
        none = [np.empty(0, np.int64)]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(none + [f[k] for f in found])))
             for k in (0, 1)], ["hashes", "positions"])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # In parts, so that few texts are held as Python objects at a time.
            yield pa.concat_arrays([prints(part) for part in slices(texts, 2 << 20)] or [prints(texts)])

    return F.arrow_udf(run, "hashes array<bigint>, positions array<bigint>").asNondeterministic()(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common, 0 to 1.

    Twice the common ones over the sum of both; 1 for two empty fingerprints.
    """
    both = F.size(F.array_distinct(one)) + F.size(F.array_distinct(other))
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(one, other)) / both)


def as_text(hashes: Column) -> Column:
    """Hashes as one string of 8 hexadecimal digits each, in order of position."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")
