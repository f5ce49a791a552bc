import random
import re
from collections import Counter, defaultdict

from agora.llm import phrases


def plain(rows, support, top, longest=4):
    """The same result, one phrase at a time."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        kept = []
        for phrase, a in frequent.items():
            score, _, left, right = min(
                (2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                for k in range(1, len(phrase)))
            inside = any(100 * b >= 80 * a and any(longer[k:k + len(phrase)] == phrase for k in range(len(longer)))
                         for longer, b in frequent.items() if len(longer) > len(phrase))
            if not inside:
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


def test_phrases_equal_a_plain_count(spark):
    random.seed(2)
    words = ["New", "york", "the", "É", "of", "a b", "x\x00", "state", "."]
    rows = [("".join(random.choice(words) + random.choice([" ", " ", "\t", "  ", ", ", "\n"])
                     for _ in range(random.randrange(60))), random.choice(["en", "en", "en", "de", None]))
            for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), ("!?", None), ("new york state of mind " * 2000, "en"), ("same same", "en")] * 3
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string")
    for part_bytes, support in ((1 << 20, 30), (4000, 30), (4000, 5)):
        found = phrases.frequent_phrases(docs.repartition(7), support=support, part_bytes=part_bytes)
        got = phrases.collocations(found, top=40)
        assert sorted(map(tuple, got.collect())) == plain(rows, support, 40)


def test_phrases_of_one_word_and_of_empty_tables(spark):
    docs = spark.createDataFrame([("a b a", "en"), ("a", None)], "text string, lang string")
    found = phrases.frequent_phrases(docs, longest=1, support=2)
    assert sorted(map(tuple, found.collect()), key=str) == [("en", 0, None, 3), ("en", 1, "a", 2), ("und", 0, None, 1)]
    assert phrases.collocations(phrases.frequent_phrases(docs.where("false"))).count() == 0
