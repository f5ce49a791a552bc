"""Verbatim overlap between documents and benchmark texts, found with suffix arrays.

Every slice of documents becomes a suffix array of words, and every suffix of the
benchmark texts is looked up in it by binary search, one word deeper each time, until no
document goes on with it.  That gives its longest verbatim match and all the places that
share a whole window with it.  The array leaves out stretches that can't hold a match:
those shorter than the shortest window once words foreign to the benchmark cut the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.common import as_bytes, slices, with_struct

# Digits, letters and all bytes from 0x80 on make words; A-Z count as a-z, the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Benchmark text looked up in one pass; it is what a broadcast holds.
BLOCK_CHARS = 16 << 20
RESULT = "n_words bigint, n_hit bigint, longest int, items array<string>, spans array<struct<first:int,words:int>>"
FIELDS = ["n_words", "n_hit", "longest", "items", "spans"]
SPANS = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())]))


class BenchmarkWords:
    """Benchmark texts as word numbers, with the windows to look for."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        texts = [(item or "", (text or "").encode().translate(WORD_BYTES).split()) for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        self.items = [item for item, _ in texts]
        self.ids: dict[bytes, int] = {}
        self.words = np.array([self.ids.setdefault(w, len(self.ids) + 1)
                               for _, words in texts for w in [*words, b""]], np.int64)
        sizes = np.array([len(words) for _, words in texts], np.int64)
        self.ids.pop(b"", None)
        first = np.cumsum(sizes + 1) - sizes - 1
        self.words[first + sizes] = -1
        self.item = np.repeat(np.arange(len(sizes)), sizes)
        self.start = np.arange(len(self.item)) + self.item
        left = (first + sizes)[self.item] - self.start
        # Words that make a window from each suffix on; 0 where none starts.
        need = np.minimum(window, sizes)
        self.need = np.where(left >= need[self.item], need[self.item], 0)
        self.shortest, self.longest = int(need.min(initial=window)), int(sizes.max(initial=0))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in order of the next ``depth`` words at least, by prefix doubling."""
    rank, done = np.unique(words, return_inverse=True)[1], 1
    while done < depth and rank.max(initial=0) + 1 < len(words):
        after = np.zeros_like(rank)
        after[:-done] = rank[done:] + 1
        rank, done = np.unique(rank * (len(words) + 1) + after, return_inverse=True)[1], done * 2
    return np.argsort(rank, kind="stable")


def lookup(words: np.ndarray, order: np.ndarray, tests: BenchmarkWords) -> tuple[np.ndarray, ...]:
    """Longest match of each benchmark suffix, and the range of ``order`` that shares its window."""
    words = np.append(words, np.zeros(tests.longest + 1, words.dtype))
    longest = np.zeros(len(tests.start), np.int64)
    from_, to = np.zeros_like(longest), np.zeros_like(longest)
    live = np.arange(len(tests.start))
    low, high, depth = np.zeros_like(live), np.full_like(live, len(order)), 0
    while len(live):
        wanted = tests.words[tests.start[live] + depth]
        low, high = (_search(words, order, low, high, depth, wanted + side) for side in (0, 1))
        found = low < high
        live, low, high, depth = live[found], low[found], high[found], depth + 1
        longest[live] = depth
        whole = tests.need[live] == depth
        from_[live[whole]], to[live[whole]] = low[whole], high[whole]
    return longest, from_, to


def _search(words, order, low, high, depth, wanted) -> np.ndarray:
    """First place in each range whose word at ``depth`` is ``wanted`` or comes after it."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        less = words[order[middle] + depth] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


def _expand(from_: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index of the ranges, and the number of the range it belongs to."""
    size = to - from_
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) - (np.cumsum(size) - size)[of] + from_[of], of


def overlaps(texts: list[bytes], earlier: list, tests: BenchmarkWords) -> list[tuple]:
    """(words, words hit, longest match, items, spans hit) of each text.

    ``earlier`` holds the result of other benchmark texts for the same documents, or None.
    """
    numbers = [np.fromiter(map(tests.ids.get, words, repeat(0)), np.int64, len(words))
               for words in (t.translate(WORD_BYTES).split() for t in texts)]
    sizes = np.array([len(n) for n in numbers], np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    words = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
    for at, n in zip(first, numbers):
        words[at:at + len(n)] = n
    known = np.diff(np.concatenate(([0], words > 0, [0])).astype(np.int8))
    runs = np.stack((np.flatnonzero(known == 1), np.flatnonzero(known == -1)))
    runs = runs[:, runs[1] - runs[0] >= tests.shortest]
    place, _ = _expand(runs[0], runs[1] + 1)  # each run with the separator after it
    kept = words[np.minimum(place, len(words) - 1)]
    order = suffix_array(kept, tests.longest)
    longest, from_, to = lookup(kept, order, tests)
    hit, longest_of = np.zeros(len(words) + 1, np.int64), np.zeros(len(texts), np.int64)
    found = np.flatnonzero(to > from_)
    index, of = _expand(from_[found], to[found])
    at, suffix = place[order[index]], found[of]
    np.add.at(hit, at, 1)
    np.add.at(hit, at + tests.need[suffix], -1)
    doc = np.searchsorted(first, at, side="right") - 1
    pairs = np.unique(doc * max(1, len(tests.items)) + tests.item[suffix])
    items: dict[int, list[str]] = {}
    for d, item in zip((pairs // max(1, len(tests.items))).tolist(), (pairs % max(1, len(tests.items))).tolist()):
        items.setdefault(d, []).append(tests.items[item])
    # The longest match of a document is that of its longest common stretch with one suffix.
    for s in np.unique(suffix):
        same = order[from_[s]:to[s]]
        length, going = int(tests.need[s]), np.arange(len(same))
        while len(going):
            longest_of[np.searchsorted(first, place[same[going]], side="right") - 1] = np.maximum(
                longest_of[np.searchsorted(first, place[same[going]], side="right") - 1], length)
            if length >= longest[s]:
                break
            going = going[kept[np.minimum(same[going] + length, len(kept) - 1)] == tests.words[tests.start[s] + length]]
            length += 1
    for d, before in enumerate(earlier):
        for span in (before or {}).get("spans") or ():
            hit[first[d] + span["first"]] += 1
            hit[first[d] + span["first"] + span["words"]] -= 1
    edges = np.diff(np.concatenate(([0], np.cumsum(hit) > 0, [0])).astype(np.int8))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    spans: dict[int, list[dict]] = {}
    for d, b, e in zip((np.searchsorted(first, begins, side="right") - 1).tolist(), begins.tolist(), ends.tolist()):
        spans.setdefault(d, []).append({"first": b - int(first[d]), "words": e - b})
    out = []
    for d, n in enumerate(sizes.tolist()):
        before = earlier[d] or {}
        mine = spans.get(d, [])
        out.append((n, sum(s["words"] for s in mine), max(int(longest_of[d]), before.get("longest") or 0),
                    (before.get("items") or []) + items.get(d, []), mine))
    return out


def _overlap_column(text: Column, before: Column, tests) -> Column:
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            rows: list[tuple] = []
            for part in slices(texts):
                rows += overlaps(as_bytes(part), earlier.slice(len(rows), len(part)).to_pylist(), tests.value)
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.string()), SPANS)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], FIELDS)

    return F.arrow_udf(run, RESULT).asNondeterministic()(text, before)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", *, window: int = 10) -> DataFrame:
    """``docs`` with their verbatim overlap with the texts of ``benchmark``.

    A window is ``window`` consecutive words of an item, or a whole shorter item.  Adds
    ``n_words``; ``n_hit``, the words inside any occurrence of a window; ``longest``, the
    words of the longest match; ``items``, the ids (as text) of items with an occurrence;
    and ``spans``, the stretches hit (first word from 0, and words).  Columns of these
    names are replaced.  Null and empty texts have no words and no hits; items without
    words match nothing; repeated rows get equal results.

    The benchmark is read in blocks of about ``BLOCK_CHARS`` characters, so what a task
    holds does not grow with it.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("i"), F.col(item_text_col).alias("t"))
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    result = F.lit(None).cast(f"struct<{RESULT}>")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block)
        tests = BenchmarkWords([tuple(r) for r in part.collect()], window)
        result = _overlap_column(F.col(text_col), result, docs.sparkSession.sparkContext.broadcast(tests))
    return with_struct(docs, result, FIELDS)


def remove_overlapping(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark text; columns are unchanged."""
    marked = find_overlaps(docs.select(F.struct(*docs.columns).alias("__row"), F.col("text")), benchmark, **settings)
    return marked.where("n_hit = 0").select("__row.*")
