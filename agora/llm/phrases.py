"""Frequent phrases of a corpus and how firmly their words belong together.

Frequent phrases are found in two passes (Savasere, Omiecinski and Navathe, "An efficient
algorithm for mining association rules in large databases", 1995).  The texts are cut into
shards.  A phrase that reaches the support in the whole corpus must reach a shard's share of
it in one shard at least.  So the first pass mines every shard completely at that lowered
support, and the second counts all phrases found anywhere, in all shards, exactly.

Words come first, then pairs, then longer phrases; each step only looks at phrases whose
shorter pieces are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.common import as_bytes, cut_lineage, free_shuffles, slices

SPACE, BREAK = 0x20, 0xFF
# Lower-cases A-Z, makes tabs spaces, and turns the marks that end a piece into a byte that UTF-8 never holds.
PREPARED = bytes(SPACE if b == 9 else BREAK if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b
                 for b in range(256))
# Each length of phrases has a table of 2 to this power bits, whatever the size of the corpus.
MARK_POWER = 25
# The corpus is mined in this many shards, whatever its size, so that a shard's share of the
# support stays above one or two places.  A shard has as many tasks as it needs.
SHARDS = 10
# Low bits of a mark that hold the shard and the length.
LENGTH_BITS, LOW_BITS = 3, np.uint64(24)
# Rows of a batch that a task hands back.
ROWS = 1 << 16
# Shares in which the phrases of a part are sorted.
SHARES = 8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def coded_words(text: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a prepared text, and for each whether it is in the same piece as the one before."""
    data = np.frombuffer(text, np.uint8)
    ends = data == BREAK
    inside = ~ends & (data != SPACE)
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, inside.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    pieces = np.cumsum(ends, dtype=np.int32)[starts]
    return words.dictionary_encode(), np.diff(pieces, prepend=-1) == 0


class Part:
    """The words of many texts of one language, as numbers."""

    def __init__(self, lang: str, texts: list[tuple[pa.DictionaryArray, np.ndarray]]):
        coded = pa.chunked_array([words for words, _ in texts]).unify_dictionaries()
        self.lang = lang
        self.words = coded.chunk(0).dictionary.to_pylist()
        self.ids = np.concatenate([c.indices.to_numpy() for c in coded.chunks])
        seed = xxhash.xxh64_intdigest(lang)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words), np.uint64, len(self.words))
        self.follows = np.concatenate([follows for _, follows in texts])
        texts.clear()
        del coded
        pa.default_memory_pool().release_unused()

    def marks(self, starts: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of the phrase at each start."""
        result = self.hashes[self.ids[starts]]
        for k in range(1, length):
            result = result * MULTIPLIER + self.hashes[self.ids[starts + k]]
        return result

    def phrases(self, longest: int, least: float, known: list[np.ndarray]) -> Iterator[tuple]:
        """For each length the phrases found: length, a start of each, counts and marks.

        Kept are phrases that occur ``least`` times, made of shorter phrases that were kept,
        and whose mark is set in the table of their length, if ``known`` has one.
        """
        at, number = np.arange(len(self.ids), dtype=np.int32), self.ids
        for length in range(1, longest + 1):
            if length > 1:
                # A phrase is built from two overlapping ones, a word shorter, that were kept.
                kept = np.zeros(len(self.ids) + 1, bool)
                kept[at] = True
                kept[:-1] &= self.follows
                grows = kept[at + 1]
                at, number = at[grows], number[grows]
            starts, counts, number = self._distinct(at, number, length)
            marks, found = self.marks(starts, length), counts >= least
            if length <= len(known):
                found &= is_marked(known[length - 1], marks)
            yield length, starts[found], counts[found], marks[found]
            keep = found[number]
            at, number = at[keep], number[keep]

    def _distinct(self, at: np.ndarray, shorter: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A start and the count of each distinct phrase, and which of them stands at each place.

        ``shorter`` numbers the phrases at these places without their last word.  Only a
        share of the phrases is sorted at a time, to save memory.
        """
        number, starts, counts, before = np.empty(len(at), np.int32), [], [], 0
        for share in range(SHARES):
            here = np.flatnonzero(shorter % SHARES == share)
            code = shorter[here].astype(np.int64)
            if length > 1:
                code = code * len(self.words) + self.ids[at[here] + (length - 1)]
            _, first, inverse, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
            number[here] = inverse + before
            before += len(first)
            starts.append(at[here[first]])
            counts.append(count)
        return np.concatenate(starts), np.concatenate(counts), number

    def text(self, start: int, length: int) -> bytes:
        return b" ".join([self.words[w] for w in self.ids[start:start + length]])


def cells(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the marks' bits are in a table: the 64-bit cell, and the bit in it."""
    place = marks >> np.uint64(64 - MARK_POWER)
    return place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63))


def is_marked(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    cell, bit = cells(marks)
    return table[cell] & bit != 0


def parts(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[Part]:
    """The parts of a partition's (lang, text) rows, one for each language.

    One with more than ``part_bytes`` of text gives several parts for its languages.
    """
    waiting: dict[str, list] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for rows in slices(batch):
            for lang in pc.unique(rows.column(0)).to_pylist():
                texts = as_bytes(rows.column(1).filter(pc.equal(rows.column(0), lang)))
                waiting.setdefault(lang, []).append(coded_words(b"\n".join(texts).translate(PREPARED)))
                sizes[lang] = sizes.get(lang, 0) + sum(map(len, texts))
            while sum(sizes.values()) >= part_bytes:
                lang = max(sizes, key=sizes.get)
                del sizes[lang]
                yield Part(lang, waiting.pop(lang))
    for lang in list(waiting):
        yield Part(lang, waiting.pop(lang))


@dataclass(frozen=True)
class Search:
    """One step of the search: phrases of ``shortest`` to ``longest`` words.

    ``tables`` marks the phrases of each length that may be frequent, as far as known.
    """

    shortest: int
    longest: int
    part_bytes: int
    tables: Broadcast

    def shares(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """First pass: how often each phrase occurs in a part, by its mark.

        The low bits of a mark are given to the shard and the length; the high ones remain.
        """
        shard = TaskContext.get().partitionId() % SHARDS
        for part in parts(batches, self.part_bytes):
            for length, _, counts, marks in part.phrases(self.longest, 1, self.tables.value):
                if length >= self.shortest:
                    own = np.uint64(shard << LENGTH_BITS | length - self.shortest)
                    yield _batch(mark=(marks >> LOW_BITS << LOW_BITS | own).view(np.int64), n=counts.astype(np.int32))

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Second pass: each part's count of every marked phrase, and of all its words under a null phrase."""
        for part in parts(batches, self.part_bytes):
            if self.shortest == 1:
                yield self._counted(part.lang, 0, [None], np.array([len(part.ids)]), np.zeros(1, np.uint64))
            for length, starts, counts, marks in part.phrases(self.longest, 1, self.tables.value):
                for k in range(0, len(starts) if length >= self.shortest else 0, ROWS):
                    texts = [part.text(s, length) for s in starts[k:k + ROWS].tolist()]
                    yield self._counted(part.lang, length, texts, counts[k:k + ROWS], marks[k:k + ROWS])

    @staticmethod
    def _counted(lang: str, length: int, texts: list, counts: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        return _batch(lang=[lang] * len(texts), words=np.full(len(texts), length, np.int32),
                      phrase=pa.array(texts, pa.binary()).cast(pa.string()), n=counts, mark=marks.view(np.int64))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def frequent_phrases(docs: DataFrame, *, longest: int = 4, support: int = 30, text_col: str = "text",
                     lang_col: str = "lang", part_bytes: int = 32 << 20) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur ``support`` times in a language: lang, words, phrase, n.

    The marks ``.,;:!?`` and line ends cut texts into pieces, spaces and tabs cut pieces into
    words, and a phrase is a run of words within a piece; all its places count, also those
    that overlap.  A to Z count as a to z.  A null language is ``und``, a null text is
    empty.  The row with a null phrase holds the number of all words of a language.

    A phrase of the first pass sets one bit of a table of fixed size, which all tasks get.
    Two phrases may share a bit.  Then the second pass counts both, and the one that does
    not reach the support goes.  ``part_bytes`` is the text that a task mines at a time, and
    bounds its memory.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tables, found = [], []
    for shortest, last in [(1, 1), (2, 2), (3, longest)][:longest]:
        marked = list(tables)
        if shortest > 1:  # there are few enough words to count them all
            search = Search(shortest, last, part_bytes, context.broadcast(tables))
            local = (rows.mapInArrow(search.shares, "mark bigint, n int").groupBy("mark").agg(F.sum("n").alias("n"))
                     .where(F.col("n") * SHARDS >= support))
            length = F.col("mark").bitwiseAND((1 << LENGTH_BITS) - 1) + shortest
            marked += _tables(local.select(length.alias("length"), "mark"), shortest, last)
            free_shuffles(docs.sparkSession)
        search = Search(shortest, last, part_bytes, context.broadcast(marked))
        counted = rows.mapInArrow(search.counts, "lang string, words int, phrase string, n bigint, mark bigint")
        found.append(cut_lineage(counted.groupBy("lang", "words", "phrase")
                                 .agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))
                                 .where((F.col("n") >= support) | F.col("phrase").isNull())))
        tables += _tables(found[-1].where("phrase is not null").select(F.col("words").alias("length"), "mark"),
                          shortest, last)
        free_shuffles(docs.sparkSession)
    return reduce(DataFrame.union, found).drop("mark")


def _tables(marks: DataFrame, shortest: int, longest: int) -> list[np.ndarray]:
    """A table of marks for each length; the driver gets 2 to the MARK_POWER bits at most for each."""
    place = F.shiftrightunsigned("mark", 64 - MARK_POWER)
    merged = (marks.select("length", F.shiftright(place, 6).alias("cell"), place.bitwiseAND(63).cast("int").alias("at"))
              .groupBy("length", "cell").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits")).toArrow())
    length, cell, bits = (merged.column(k).to_numpy() for k in range(3))
    tables = np.zeros((longest - shortest + 1, 1 << MARK_POWER - 6), np.uint64)
    tables[length - shortest, cell] = bits.view(np.uint64)
    return list(tables)


def collocations(phrases: DataFrame, *, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two or more words in each language whose words belong together most.

    ``phrases`` comes from :func:`frequent_phrases`.  A phrase of ``a`` places can be cut in two
    parts of ``l`` and ``r`` places; its score is the least of ``2000000 a / (l + r)``, rounded
    down, over all cuts (the first of equal ones).  A million means that neither part ever
    stands without the other.  Phrases inside a longer frequent one with ``covered_percent`` of
    their places are left out.  Ties go to the more frequent phrase, then to the first by bytes.

    Returns lang, rank, phrase, a, l, r, n (all words of the language), score.
    """
    known = phrases.where("phrase is not null")
    parts_of = known.select("lang", "phrase", "n")
    whole = known.where("words > 1")
    cuts = whole.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                       F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    scored = (cuts.join(parts_of.toDF("lang", "left", "l"), ["lang", "left"])
              .join(parts_of.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    covering = (whole.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase"))
                .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    free = scored.join(covering, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered_percent}"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = phrases.where("phrase is null").select("lang", "n")
    return (free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
