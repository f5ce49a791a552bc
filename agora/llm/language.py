"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to three
letters, word edges counted as a letter).  A text is compared with every profile by how
far its own most frequent n-grams are out of place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.numeric import hash_fraction
from agora.llm.common import with_struct

UNKNOWN = "und"
EDGE = 1  # stands for a word edge; no letter has this code point
CHUNK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, as sorted numbers (21 bits a letter), and their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, EDGE).astype(np.int64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    codes = codes[kept]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([EDGE] if codes[0] != EDGE else [], codes, [EDGE] if codes[-1] != EDGE else []))
    codes = codes.astype(np.int64)
    parts = []
    for start in range(0, len(codes), CHUNK):
        one = codes[start:start + CHUNK + 2]
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        single = one[:CHUNK]
        grams = np.concatenate((single[single != EDGE], two[:CHUNK], three[:CHUNK][one[1:-1][:CHUNK] != EDGE]))
        parts.append(np.unique(grams, return_counts=True))
    return parts[0] if len(parts) == 1 else _summed(parts)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; equal counts go by number."""
    if len(grams) > size:
        least = -np.partition(-counts, size - 1)[size - 1]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


def train_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", *,
                   profile_size: int = 300, sample: int = 5_000) -> dict[str, list[int]]:
    """The most frequent n-grams of each language, most frequent first.

    Learns from about ``sample`` documents of each language, chosen by a hash of their id;
    rows without a text or language are left out.  The result holds ``profile_size``
    numbers per language.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id"))
    share = {lang: sample / n for lang, n in known.groupBy("lang").count().collect()}
    if not share:
        return {}
    limit = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by: dict[str, list] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                by.setdefault(lang, []).append(ngram_counts(text))
                if len(by[lang]) == 256:
                    by[lang] = [_summed(by[lang])]
            for lang, parts in by.items():
                grams, n = _summed(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (known.where(F.coalesce(hash_fraction("id", "profiles"), F.lit(0.0)) < limit).select("text", "lang")
            .mapInArrow(count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= profile_size)
            .select("lang", "rank", "gram").collect())
    profiles: dict[str, list[int]] = {}
    for lang, _, gram in sorted(rows):
        profiles.setdefault(lang, []).append(gram)
    return profiles


class Profiles:
    """Language profiles as one table of ranks."""

    def __init__(self, profiles: dict[str, list[int]], size: int) -> None:
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), size, np.int32)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is nearest, and how near it is (0 to 1)."""
        grams = most_frequent(*ngram_counts(text or ""), self.size)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[at] == grams, at, len(self.grams))]
        apart = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.langs[best], 1 - float(apart[best]) / (self.size * len(grams))


def identify(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text", *,
             profile_size: int = 300) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (columns of these names are replaced).

    The score is 1 for n-grams in the very order of the profile and 0 for none of them in
    it.  A null text, and one without a letter, is ``und`` with score 0, as is every text
    when there are no profiles; equally near languages go by name.
    """
    table = docs.sparkSession.sparkContext.broadcast(Profiles(profiles, profile_size))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [table.value.nearest(t) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())], ["lang_pred", "score"])

    udf = F.arrow_udf(run, "lang_pred string, score double").asNondeterministic()
    return with_struct(docs, udf(F.col(text_col)), ["lang_pred", "score"])
