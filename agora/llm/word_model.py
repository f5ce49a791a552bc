"""Text probabilities from a hierarchical Pitman-Yor language model.

Every distribution is a Chinese restaurant whose new tables draw their dish from a parent:

* a document's restaurant serves the words of that text so far; its parent is
* the restaurant of the previous word, which serves the training words that followed it; all
  of these share as their parent
* the corpus restaurant of all training words, which serves each word at one table; its
  parent spells words out, symbol by symbol, from
* restaurants for the last three, two, one and no symbols, each the parent of the longer
  contexts that end in it.

Words that don't occur in training count as one outcome, "unknown": it has the part of the
spelling probabilities that the training words leave over.

The seating in the restaurants of previous words and of symbols is sampled by Gibbs sweeps and
their predictive probabilities are averaged over the samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.llm.common import LOWER_ASCII, as_bytes, free_shuffles, scratch_tables
from agora.plans._io import materialize
from agora.session import fresh_output_dir

# Symbols: the end of a word, a-z, digits, ".", ",", other ASCII, first bytes of longer
# characters, and eight classes of their further bytes.  A byte is equally likely to be any of its class.
SYMBOLS, CONTEXT = 40, 3
SYMBOL = np.full(256, 30, np.int64)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[48:58] = 27
SYMBOL[46], SYMBOL[44] = 28, 29
SYMBOL[0x80:0xC0] = 32 + np.arange(64) // 8
SYMBOL[0xC0:] = 31
SPREAD = np.log10(np.bincount(SYMBOL, minlength=SYMBOLS).clip(1))
END = ""  # the word that ends every text
BATCH_CHARS = 8 << 20
# The followers of a previous word are dealt to one task for each so many occurrences.
CROWD = 1 << 20
# Pairs of words are shuffled in so many shares, to need less disk at a time.
SHARES = 4
# Figures of many pairs travel as the bytes of one array for each batch and part.
# ``context``, ``followers`` and ``splits`` have one value for each first word.  A follower is known
# by 48 bits of its hash, ``high`` and ``low``.
PAIR_KINDS = {"context": np.uint64, "followers": np.int32, "splits": np.int32,
              "high": np.uint32, "low": np.uint16, "n": np.int32, "rarity": np.int8}
PAIR_FIELDS = ", ".join(["batch bigint", "part bigint", *(f"{name} binary" for name in PAIR_KINDS)])
SEATED_FIELDS = "batch bigint, part bigint, served binary, spare binary, key bigint, crowded double"


@dataclass(frozen=True)
class Settings:
    """Discounts and strengths of the restaurants, and the Gibbs sweeps."""

    symbol_discount: float = 0.5
    symbol_strength: float = 1.0
    word_strength: float = 10.0
    pair_discount: float = 0.8
    pair_strength: float = 5.0
    text_discount: float = 0.8
    text_strength: float = 300.0
    burn_in: int = 6
    samples: int = 4


def symbol_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context and symbol as one number, log10 class size, length) of all symbols of all words."""
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    symbols = SYMBOL[data]
    symbols[ends] = 0
    place = np.arange(len(data)) - np.repeat(ends + 1 - sizes, sizes)
    codes, factor = symbols.copy(), SYMBOLS
    for back in range(1, CONTEXT + 1):
        codes[back:] += np.where(place[back:] >= back, symbols[:-back], 0) * factor
        factor *= SYMBOLS
    spread = SPREAD[symbols]
    spread[ends] = 0
    return codes, spread, sizes


def seat(customers: np.ndarray, base: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers sit down one by one.

    ``base`` is the weight of a new table for the dish; its open tables weigh their customers
    less the discount.  The first 32 customers choose one by one; the few tables that later
    ones open are drawn from a Poisson distribution.
    """
    tables = (customers > 0).astype(np.int64)
    going = np.flatnonzero(customers > 1)
    for seated in range(1, 32):
        if not len(going):
            break
        opens = random.random(len(going)) * (base[going] + seated - discount * tables[going]) < base[going]
        tables[going] += opens
        going = going[customers[going] > seated + 1]
    rest = base[going] - discount * tables[going]
    later = random.poisson(base[going] * np.log((rest + customers[going]) / (rest + 32)))
    tables[going] = np.minimum(tables[going] + later, customers[going])
    return tables


def predictive_symbols(counts: np.ndarray, settings: Settings) -> np.ndarray:
    """Probability of each symbol after each context, averaged over sampled seatings.

    ``counts`` has an entry for each number that ``symbol_codes`` can give.
    """
    random, discount, strength = np.random.default_rng(11), settings.symbol_discount, settings.symbol_strength
    levels = [SYMBOLS ** (n + 1) for n in range(CONTEXT + 1)]
    customers = [np.zeros(n, np.int64) for n in levels[:-1]] + [counts]
    for n in reversed(range(CONTEXT)):  # at first each dish has one table
        customers[n] = (customers[n + 1] > 0).reshape(-1, levels[n]).sum(axis=0)
    tables = [(c > 0).astype(np.int64) for c in customers]
    total = np.zeros(levels[-1])
    for sweep in range(settings.burn_in + settings.samples):
        above = np.full(SYMBOLS, 1 / SYMBOLS)
        parents = []
        for c, t in zip(customers, tables):
            parents.append(above)
            of_context = (strength + discount * t.reshape(-1, SYMBOLS).sum(axis=1)).repeat(SYMBOLS)
            all_of_context = (strength + c.reshape(-1, SYMBOLS).sum(axis=1)).repeat(SYMBOLS)
            above = (c - discount * t + of_context * np.resize(above, len(c))) / all_of_context
        if sweep >= settings.burn_in:
            total += above
        for n in reversed(range(CONTEXT + 1)):
            used = np.flatnonzero(customers[n])
            of_context = strength + discount * tables[n].reshape(-1, SYMBOLS).sum(axis=1)
            base = of_context[used // SYMBOLS] * parents[n][used % len(parents[n])]
            tables[n] = np.zeros(levels[n], np.int64)
            tables[n][used] = seat(customers[n][used], base, discount, random)
            if n:
                customers[n - 1] = tables[n].reshape(-1, levels[n - 1]).sum(axis=0)
    return total / settings.samples


@dataclass
class WordModel:
    """What scoring needs besides the counts of a text's own words; its size is fixed."""

    log_symbols: np.ndarray
    tokens: int
    types: int
    discount: float  # of the corpus restaurant
    settings: Settings
    unknown: float = 1.0

    def spelling(self, words: list[bytes]) -> np.ndarray:
        """Probability of spelling each word out."""
        codes, spread, sizes = symbol_codes(words)
        return 10 ** np.add.reduceat(self.log_symbols[codes] - spread, np.cumsum(sizes) - sizes).astype(np.float64)

    def word_probability(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Probability of each word in the corpus restaurant, given its training count."""
        discount, strength = self.discount, self.settings.word_strength
        base = np.where(counts > 0, self.spelling(words), self.unknown)
        served = np.maximum(counts - discount, 0) + (strength + discount * self.types) * base
        return np.maximum(served / (strength + self.tokens), 1e-300)

    def score(self, words: np.ndarray, first: np.ndarray, probability: np.ndarray) -> np.ndarray:
        """Log10 probability of texts, given as word numbers and the first place of each text.

        ``probability`` is that of each word after the previous one.  Each word is predicted
        from those before it in the text.
        """
        sizes = np.diff(np.append(first, len(words)))
        text = np.repeat(np.arange(len(first)), sizes)
        key = text * (words.max() + 1) + words
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([True], np.diff(key[order]) != 0))
        begin = np.flatnonzero(fresh)
        before = np.empty(len(words), np.int64)
        before[order] = np.arange(len(words)) - np.repeat(begin, np.diff(np.append(begin, len(words))))
        new = np.cumsum(before == 0) - (before == 0)
        tables, place = new - new[first][text], np.arange(len(words)) - first[text]
        discount, strength = self.settings.text_discount, self.settings.text_strength
        served = np.maximum(before - discount, 0) + (strength + discount * tables) * probability
        return np.add.reduceat(np.log10(served / (strength + place)), first)


@dataclass
class Vocabulary:
    """The words of a batch of documents by their hashes, with their counts in all training texts."""

    numbers: dict[bytes, int]
    key: np.ndarray
    count: np.ndarray
    outcome: np.ndarray  # all unknown words are one outcome
    probability: np.ndarray
    crowded: np.ndarray  # discounts of restaurants split over several parts, otherwise NaN

    @classmethod
    def read(cls, table: pa.Table, model: WordModel) -> Vocabulary:
        names = [w for c in table["word"].chunks for w in as_bytes(c)]
        count = table["n"].to_numpy()
        # The same hash as Spark's xxhash64.
        key = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in names), np.uint64, len(names))
        key[count == 0] = 0
        order = np.argsort(key, kind="stable")
        names, count = [names[k] for k in order], count[order]
        crowded = table["crowded"].to_numpy()[order] if "crowded" in table.column_names else np.full(len(names), np.nan)
        return cls(dict(zip(names, range(len(names)))), key[order], count,
                   np.where(count > 0, np.arange(len(names)), np.argmin(count)),
                   model.word_probability(names, count), crowded)


@dataclass
class Pairs:
    """The distinct pairs of a known word and the next one in a batch, by part and hashes.

    The order depends on the pairs alone, so that figures computed for them elsewhere can be
    sent back without the pairs.
    """

    places: np.ndarray  # of the words that follow a known one
    at: np.ndarray  # number of the pair at each of these places
    before: np.ndarray
    word: np.ndarray
    part: np.ndarray
    splits: np.ndarray

    @classmethod
    def find(cls, words: np.ndarray, first: np.ndarray, known: Vocabulary, parts: int) -> Pairs:
        """Pairs of texts given as word numbers; the end of a text comes before each first word."""
        previous = np.roll(words, 1)
        previous[first] = known.numbers[END.encode()]
        places = np.flatnonzero(known.count[previous] > 0)
        codes, at = np.unique(previous[places] * len(known.count) + known.outcome[words[places]], return_inverse=True)
        before, word = np.divmod(codes, len(known.count))
        splits = 1 + known.count[before] // CROWD
        salt = known.key[word] % splits.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        part = ((known.key[before] + salt) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")  # words are numbered by their hashes
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return cls(places, rank[at], before[order], word[order], part[order], splits[order])

    def to_table(self, batch: int, learned: np.ndarray, known: Vocabulary) -> pa.Table:
        """One row for each part, with the number of each pair at places where ``learned`` holds."""
        n = np.bincount(self.at, learned[self.places], len(self.word)).astype(np.int32)
        parts, begin = np.unique(self.part, return_index=True)
        offsets = np.append(begin, len(n))
        fresh = np.flatnonzero((np.diff(self.before, prepend=-1) != 0) | (np.diff(self.part, prepend=-1) != 0))
        key = known.key[self.word]
        rarity = np.clip(-4 * np.log2(known.probability[self.word]), 0, 127)
        firsts = (known.key[self.before[fresh]], np.diff(fresh, append=len(n)), self.splits[fresh])
        pairs = (key >> np.uint64(32), key >> np.uint64(16) & np.uint64(0xFFFF), n, rarity)
        columns = [_packed(at, values.astype(kind)) for (at, values), kind in zip(
            [*((np.searchsorted(fresh, offsets), v) for v in firsts), *((offsets, v) for v in pairs)], PAIR_KINDS.values())]
        return pa.table([pa.array(np.full(len(parts), batch)), pa.array(parts), *columns], ["batch", "part", *PAIR_KINDS])


def _packed(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """The bytes of each stretch of values."""
    return pa.array([values[a:b].tobytes() for a, b in pairwise(offsets)], pa.binary())


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, kind) for b in table[name].to_pylist()])


def seat_pairs(found: pa.Table, settings: Settings) -> pa.Table:
    """Seat the followers of the previous words of one part.

    Returns for each row of ``found``, pair by pair, ``served``, the customers of the word less
    the discounts of its tables, and ``spare``, the discounts of all tables of the restaurant;
    both are means over the samples.  Each restaurant that is split over several parts has its
    ``key`` and this part's share of ``spare``, named ``crowded``, in one more row without a batch.
    """
    context, followers, splits, high, low, n, rarity = (
        _unpacked(found, name, kind) for name, kind in PAIR_KINDS.items())
    context, splits = context.repeat(followers), splits.repeat(followers)
    pair = (context * np.uint64(0xD6E8FEB86659FD93)) ^ (high.astype(np.uint64) << np.uint64(16) | low)
    _, index, at = np.unique(pair, return_index=True, return_inverse=True)
    customers, splits = np.bincount(at, n).astype(np.int64), splits[index]
    contexts, of = np.unique(context[index], return_inverse=True)
    rare = np.exp2(rarity[index] / -4)
    random = np.random.default_rng(found["part"][0].as_py())
    discount, used = settings.pair_discount, np.flatnonzero(customers > 1)
    tables = (customers > 0).astype(np.int64)
    total = np.zeros(len(tables))
    for sweep in range(settings.burn_in + settings.samples):
        held = np.bincount(of, tables)[of[used]] * splits[used]
        tables[used] = seat(customers[used], (settings.pair_strength + discount * held) * rare[used], discount, random)
        if sweep >= settings.burn_in:
            total += tables
    total *= discount / settings.samples
    spare = np.bincount(of, total)
    offsets = np.cumsum([0, *(len(b) for b in found["rarity"].to_pylist())])
    crowded = np.unique(of[splits > 1])
    seated = pa.table({"batch": found["batch"], "part": found["part"],
                       "served": _packed(offsets, (customers - total)[at].astype(np.float32)),
                       "spare": _packed(offsets, spare[of][at].astype(np.float32)),
                       "key": pa.nulls(len(found), pa.int64()), "crowded": pa.nulls(len(found), pa.float64())})
    shares = {"key": contexts[crowded].view(np.int64), "crowded": spare[crowded]}
    return pa.concat_tables([seated, pa.table([
        pa.array(shares[f.name]) if f.name in shares else pa.nulls(len(crowded), f.type) for f in seated.schema],
        seated.schema)])


def _seat_all(pairs: DataFrame, parts: int, settings: Settings) -> DataFrame:
    """What ``seat_pairs`` returns for every part, computed once.

    The pairs take more room than anything else.  They are written first, so that the shuffles they
    come from can be deleted, and then shuffled in SHARES, one after the other.
    """
    spark = pairs.sparkSession
    folder, shares = fresh_output_dir(spark, "word-pairs"), min(SHARES, parts)
    with scratch_tables(spark) as keep:
        kept = keep(pairs)
        for share in range(shares):
            found = kept.where(F.col("part") % shares == share)
            materialize(spark, found.groupBy("part").applyInArrow(lambda t: seat_pairs(t, settings), SEATED_FIELDS),
                        f"{folder}/{share}")
            free_shuffles(spark)
    return spark.read.schema(SEATED_FIELDS).parquet(*(f"{folder}/{share}" for share in range(shares)))


def _numbered(texts: list[bytes], numbers: dict[bytes, int], add: bool) -> list[np.ndarray]:
    """Each text as numbers of its words and the end; new words get the next numbers if ``add``."""
    found = []
    for text in texts:
        words = [*text.translate(LOWER_ASCII).split(), b""]
        if add:
            for word in words:
                numbers.setdefault(word, len(numbers))
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return found


def _count_words(docs: pa.Table) -> pa.Table:
    """Words of a batch of documents with their number in training documents."""
    numbers: dict[bytes, int] = {}
    texts = _numbered([t for c in docs["text"].chunks for t in as_bytes(c)], numbers, add=True)
    learned = [t for t, use in zip(texts, docs["learn"].to_pylist()) if use]
    counts = np.bincount(np.concatenate([np.empty(0, np.int64), *learned]), minlength=len(numbers))
    return pa.table({"batch": pa.array(np.full(len(numbers), docs["batch"][0].as_py())),
                     "word": pa.array(list(numbers), pa.binary()).cast(pa.string()), "n": pa.array(counts)})


def _count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS ** (CONTEXT + 1), np.int64)
    for batch in batches:
        if len(batch):
            codes, _, _ = symbol_codes(as_bytes(batch.column(0)))
            total += np.bincount(codes, minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["code", "n"])


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                settings: Settings = Settings()) -> DataFrame:
    """Log probability of every text under a model learned from the rows where ``learn`` holds.

    Words are split at ASCII white space, A-Z count as a-z, and every text ends with an end
    token.  Returns one row per input row: the id, ``n_tokens``; ``n_known``, the tokens
    that occur in training; ``train_tokens``; ``base_score``, the log10 probability under
    add-one smoothed word frequencies; and ``score``, that of the model.  Null and empty
    texts are just the end token; a null ``learn`` is false; rows with equal ids are
    scored one by one.

    Documents are dealt into batches of about ``BATCH_CHARS`` characters.  Each batch sends
    its distinct words with their counts and gets back the counts over all batches, so no
    task or broadcast holds the whole vocabulary.  Pairs of words do the same: they are dealt
    into as many parts by their first word, and those of a very common first word over several.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    parts = 1 + chars // BATCH_CHARS
    batch = F.pmod(F.xxhash64(id_col), F.lit(parts))
    dealt = docs.select(batch.alias("batch"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    everywhere = Window.partitionBy("word")
    words = materialize(spark, (
        dealt.select("batch", "text", "learn").groupBy("batch")
        .applyInArrow(_count_words, "batch bigint, word string, n bigint")
        .select("batch", "word", F.sum("n").over(everywhere).alias("n"),
                (F.min("batch").over(everywhere) == F.col("batch")).alias("first"))),
        fresh_output_dir(spark, "word-counts"))
    free_shuffles(spark)
    known = words.where("first and n > 0")
    tokens, types, once, twice = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                                           F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    # The usual estimate of a discount from the words seen once and twice.
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    # One row per context and symbol at most: 40^4, whatever the corpus.
    symbols = known.select("word").mapInArrow(_count_symbols, "code bigint, n bigint").groupBy("code").agg(F.sum("n"))
    counts = np.zeros(SYMBOLS ** (CONTEXT + 1), np.int64)
    table = symbols.toArrow()
    counts[table.column(0).to_numpy()] = table.column(1).to_numpy()
    model = WordModel(np.log10(predictive_symbols(counts, settings)).astype(np.float32),
                      tokens, types, discount, settings)
    trained = spark.sparkContext.broadcast(model)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = trained.value.spelling(as_bytes(batch.column(0))).sum() if len(batch) else 0.0
            yield pa.RecordBatch.from_arrays([pa.array([float(total)])], ["p"])

    covered = known.select("word").mapInArrow(spelled, "p double").agg(F.sum("p")).first()[0] or 0.0
    shared = spark.sparkContext.broadcast(replace(model, unknown=max(1 - covered, 1e-6)))

    def read(texts: pa.Table, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """All texts of a batch as word numbers, and their sizes."""
        found = [t for c in texts["text"].chunks for t in _numbered(as_bytes(c), known.numbers, add=False)]
        return np.concatenate(found), np.array([len(t) for t in found])

    def pair_up(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        known = Vocabulary.read(vocabulary, shared.value)
        all_words, sizes = read(texts, known)
        pairs = Pairs.find(all_words, np.cumsum(sizes) - sizes, known, parts)
        return pairs.to_table(texts["batch"][0].as_py(), np.repeat(texts["learn"].to_numpy(), sizes), known)

    counted = words.select("batch", "word", "n")
    pairs = dealt.groupBy("batch").cogroup(counted.groupBy("batch")).applyInArrow(pair_up, PAIR_FIELDS)
    seated = _seat_all(pairs, parts, settings)
    crowded = seated.where("batch is null").groupBy("key").agg(F.sum("crowded").alias("crowded"))
    figures = counted.join(crowded, F.xxhash64("word") == F.col("key"), "left").drop("key").unionByName(
        seated.where("batch is not null").select("batch", "part", "served", "spare"), allowMissingColumns=True)

    def score(texts: pa.Table, given: pa.Table) -> pa.Table:
        if not len(texts):
            return result([[]] * 5)
        vocabulary = given.filter(pc.is_valid(given["word"]))
        known = Vocabulary.read(vocabulary, shared.value)
        all_words, sizes = read(texts, known)
        first = np.cumsum(sizes) - sizes
        probability = known.probability[all_words]
        pairs = Pairs.find(all_words, first, known, parts)
        if len(pairs.places):
            replies = given.filter(pc.is_valid(given["part"])).sort_by("part")
            crowd = known.crowded[pairs.before]
            spare = settings.pair_strength + np.where(np.isnan(crowd), _unpacked(replies, "spare", np.float32), crowd)
            served = _unpacked(replies, "served", np.float32) + spare * known.probability[pairs.word]
            probability[pairs.places] = (served / (settings.pair_strength + known.count[pairs.before]))[pairs.at]
        base = np.log10((known.count + 1) / (tokens + types + 1))
        return result([texts["id"], sizes, np.add.reduceat((known.count > 0)[all_words], first, dtype=np.int64),
                       np.add.reduceat(base[all_words], first),
                       shared.value.score(known.outcome[all_words], first, probability)])

    def result(columns: list) -> pa.Table:
        kinds = (None, pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = ("id", "n_tokens", "n_known", "base_score", "score")
        return pa.table({n: c if k is None and len(c) else pa.array(c, k or pa.int64())
                         for n, c, k in zip(names, columns, kinds)})

    kind = docs.schema[id_col].dataType.simpleString()
    scored = (dealt.select("batch", "id", "text").groupBy("batch")
              .cogroup(figures.groupBy("batch"))
              .applyInArrow(score, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("bigint")
                         .alias("train_tokens"), "base_score", "score")
