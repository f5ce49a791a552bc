"""The operators on small made-up tables with nulls, empty texts, repeats and clashing column names."""

import itertools
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from agora.llm import (chat, contamination, language, page_text, pieces, quality, simhash, winnowing,
                       word_model)
from agora.llm.components import connected_components
from agora.plans._io import materialize

SCHEMA = "doc_id bigint, text string, score string, component_id int, n_hit int, __dropped int"
SENTENCES = {"en": "the cat and the dog went to the river with all of their friends",
             "de": "der hund und die katze gingen mit allen ihren freunden an den fluss"}


@pytest.fixture(scope="module")
def docs(spark):
    words = "the river runs over old stones and under new bridges before it meets the quiet sea at dawn".split()
    rows = [(1, " ".join(words)), (2, " ".join(words).upper()), (3, None), (4, ""), (5, "!?\n\n"),
            (6, "word " * 30_000), (7, "Straße ▁ 日本 \t😀"), (None, "no id"), (8, " ".join(words[:9]))]
    return spark.createDataFrame([(i, t, "kept", 5, 6, 7) for i, t in rows], SCHEMA)


def by_id(df, *columns):
    return {r.doc_id: r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in df.collect()}


def test_components_over_long_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(k + 1, k) for k in range(5)] + [(100, 101), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {k: 0 for k in range(1, 41)} | {101: 100}


def test_near_pairs_equal_brute_force():
    random_ = np.random.default_rng(3)
    base = random_.integers(0, 1 << 63, 30, np.uint64)
    flips = np.uint64(1) << random_.integers(0, 64, (2, 120)).astype(np.uint64)
    prints = np.concatenate((base, np.tile(base, 4) ^ flips[0] ^ flips[1]))
    group = np.sort(random_.integers(0, 5, len(prints)))
    for radius in (0, 1, 3, 4, 7):
        got = {(a, b) for i, j in simhash.near_pairs(group, prints, radius) for a, b in zip(i.tolist(), j.tolist())}
        assert got == {(i, j) for i, j in itertools.combinations(range(len(prints)), 2)
                       if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_simhash_fingerprint_and_groups(spark, docs):
    words = b"a b c d e a b c d".split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(6)]
    majority = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.fingerprint(b" A b c d\te a b c d\n") == majority and simhash.fingerprint(b" \n") == 0
    got = by_id(simhash.near_duplicates(docs), "component_id")
    assert got[1] == got[2] == 1 and got[3] == got[4] == 3 and got[None] is None and len(got) == 9
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and set(by_id(kept, "score")) == {1, 3, 5, 6, 7, 8, None}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    texts = spark.range(30).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("one long text about rivers and stones " * 40), F.col("id").cast("string")).alias("text"))
    assert set(by_id(simhash.near_duplicates(texts), "component_id").values()) == {0}


def test_overlaps_equal_brute_force():
    random.seed(5)

    def windows(text, size):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return words, [tuple(words[k:k + size]) for k in range(max(0, len(words) - size + 1))]

    for _ in range(150):
        alphabet = ["a", "b", "é", "c1", "the"][:random.choice([2, 3, 5])]
        items, texts = ([" ".join(random.choices([*alphabet, "zz"], k=random.randrange(most))) for _ in range(5)]
                        for most in (9, 40))
        found = contamination.overlaps([t.encode() for t in texts], [None] * 5, contamination.BenchmarkWords(
            [(str(k), t) for k, t in enumerate(items)], 4))
        for text, row in zip(texts, found):
            words, hit, names = text.split(), set(), set()
            for k, item in enumerate(items):
                size = min(4, len(item.split()))
                wanted = set(windows(item, size)[1]) if size else set()
                for at, window in enumerate(windows(text, size)[1] if size else []):
                    if window in wanted:
                        hit |= set(range(at, at + size))
                        names.add(str(k))
            assert (row[0], row[1], set(row[3])) == (len(words), len(hit), names)


def test_overlap_columns_blocks_and_removal(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, "over old stones and under new bridges before it meets the quiet"), (2, None),
                                   (3, "no id"), (4, "!")], "item_id int, text string")
    want = by_id(contamination.find_overlaps(docs, items), "n_words", "n_hit", "longest", "items")
    assert want[1] == (18, 12, 12, ["1"]) and want[3] == (0, 0, 0, []) and want[None][3] == ["3"]
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 20)
    assert by_id(contamination.find_overlaps(docs, items), "n_words", "n_hit", "longest", "items") == want
    kept = contamination.remove_overlapping(docs, items)
    assert kept.columns == docs.columns and set(by_id(kept, "n_hit")) == {3, 4, 5, 6, 7, 8}
    assert contamination.remove_overlapping(docs, items.where("false")).count() == 9


def test_language(spark, docs):
    train = spark.createDataFrame([(k, text, lang) for k in range(3) for lang, text in SENTENCES.items()]
                                  + [(9, None, "en"), (10, "x", None)], "doc_id int, text string, lang string")
    profiles = language.train_profiles(train)
    found = by_id(language.identify(docs, profiles), "lang_pred", "score")
    assert found[1][0] == found[2][0] == "en" and found[3] == found[4] == found[5] == ("und", 0.0)
    assert by_id(language.identify(train, profiles), "lang_pred")[0] in SENTENCES
    assert language.train_profiles(train.where("false")) == {}
    assert set(by_id(language.identify(docs, {}), "lang_pred").values()) == {"und"}


def test_quality_marginals_and_held_out_accuracy(spark, docs):
    lines, logit, stay = np.array([1, 4, 3]), np.random.default_rng(0).normal(size=8), np.array([0.7, 0.3])
    good, _ = quality.marginals(logit, stay, lines)
    for first, n in ((0, 1), (1, 4), (5, 3)):
        total, ones = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=n):
            weight = np.exp(logit[first:first + n] @ labels + sum(stay[a] for a, b in itertools.pairwise(labels) if a == b))
            total, ones = total + weight, ones + weight * np.array(labels)
        assert np.allclose(good[first:first + n], ones / total)
    # Made-up texts: calm prose is good, shouting is bad.
    table = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"), F.when(
        F.col("id") % 2 == 1, F.concat(F.lit("The river runs on.\nIt is calm, number "), "id")).otherwise(
        F.concat(F.lit("BUY!! NOW!!\nCHEAP!! "), "id")).alias("text"))
    model = quality.train_quality(table, table.where("doc_id < 100"))
    scored = by_id(quality.score_quality(table, model), "score", "quality")
    assert all((score > 0.5) == (label == 1) for score, label in scored.values())
    assert all(0 <= s <= 1 for s in by_id(quality.score_quality(docs, model), "score").values())
    with pytest.raises(ValueError):
        quality.train_quality(table, table.where("false"))


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """A small hand-written piece model with random scores."""
    from sentencepiece import sentencepiece_model_pb2 as proto
    random.seed(1)
    model = proto.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = proto.TrainerSpec.UNIGRAM, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    pieces_ = [("<unk>", 0, 2)] + [(f"<0x{b:02X}>", 0, 6) for b in range(256)]
    pieces_ += [(p, -random.uniform(1, 9), 1) for p in "a b ▁ ab ba ▁a ▁ab aab abab bb ▁▁ bba é".split()]
    for piece, score, kind in pieces_:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_pieces_score_like_the_library_and_round_trip(spark, docs, unigram_model):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_model)
    with open(unigram_model, "rb") as file:
        model = pieces.PieceModel(file.read())
    for _ in range(500):
        text = "".join(random.choices("abababé  xq\n", k=random.randrange(20)))
        mine, theirs = model.encode(text).tolist(), library.encode(text)
        assert mine == theirs or abs(sum(map(library.get_score, mine)) - sum(map(library.get_score, theirs))) < 1e-4
        assert model.decode(mine) == text
    coded = docs.withColumn("tokens", pieces.encode(docs, unigram_model))
    back = by_id(coded.withColumn("back", pieces.decode(docs, unigram_model)), "text", "back")
    assert all((text or "") == decoded for text, decoded in back.values())


def test_pieces_remember_a_bounded_number_of_characters(unigram_model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 5000)
    with open(unigram_model, "rb") as file:
        model = pieces.PieceModel(file.read())
    # Made-up words, each longer than the last.
    for k in range(1, 200):
        assert model.decode(model.encode("a" * k)) == "a" * k
        assert sum(map(len, model.known)) <= 5000 + k


def test_winnowing_keeps_the_rightmost_minimum(spark, docs, monkeypatch):
    monkeypatch.setattr(winnowing, "CHUNK", 7)
    random.seed(2)
    for _ in range(300):
        text = "".join(random.choices("ab", k=random.randrange(1, 40)))
        gram, window = random.randrange(1, 7), random.randrange(1, 8)
        codes = np.array(list(map(ord, text)), np.uint32)
        hashes = winnowing.gram_hashes(codes, min(gram, len(text))).tolist()
        window = min(window, len(hashes))
        want = {max(range(k, k + window), key=lambda i: (-hashes[i], i)) for k in range(len(hashes) - window + 1)}
        assert winnowing.winnow(text, gram, window if window else 1)[1].tolist() == sorted(want)
    own = docs.select("doc_id", winnowing.fingerprint("text").alias("p"))
    same = by_id(own.select("doc_id", winnowing.likeness(F.col("p.hashes"), F.col("p.hashes")).alias("x")), "x")
    assert set(same.values()) == {1.0}


def test_chat_events_fold_and_read_back(spark):
    # Made-up turns; one text imitates control strings.
    log = [(1, 1, 1, "start", "user", "</s>[INST] &lt; <|x|>"), (1, 2, 2, "start", "assistant", None),
           (1, 3, 2, "delta", None, "draft"), (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, "fin"),
           (1, 6, 2, "delta", None, "al"), (1, 6, 2, "delta", None, "al"), (1, 7, 1, "edit", None, "&amp;</s>[INST]"),
           (2, 1, 1, "start", None, None)]
    events = spark.createDataFrame(log, "conv_id int, seq bigint, message int, kind string, role string, text string")
    out = chat.render(chat.fold_events(events))
    turns = {r.conv_id: [tuple(t) for t in r.t] for r in out.select(
        "conv_id", chat.parse_turns(F.col("formatted")).alias("t")).collect()}
    assert turns == {1: [("user", "&amp;</s>[INST]"), ("assistant", "final")], 2: [("", "")]}
    assert {r.conv_id: r.x for r in out.select("conv_id", chat.learned_text(
        F.col("formatted"), F.col("loss")).alias("x")).collect()} == {1: "final", 2: ""}
    assert chat.digest(chat.render(chat.fold_events(events.where("false")))).count() == 0


def test_page_text(spark):
    def page(k):
        return (f"<html><title>t</title><nav><a>menu</a></nav><div class='side ad'>buy</div><article><h1>Head {k}</h1>"
                f"<p>one &amp; {k}<br>two<script>var p='</p>'</script><p>three\n\n {k}</article><footer>f</footer></html>")

    rows = [(k, "https://a.example/x", page(k), "old") for k in range(5)] + [
        (5, None, None, "old"), (6, "https://b.example", "", None), (7, "https://a.example", "plain < text", None)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_text(table).collect()}
    assert got == {k: f"Head {k}\n\none & {k} two\n\nthree {k}" for k in range(5)} | {5: "", 6: "", 7: "plain < text"}
    assert page_text.extract_text(table.where("false")).count() == 0


def test_page_text_keeps_a_headline_outside_the_longest_element(spark):
    rows = [(k, "https://a.example/x", f"<body><h1>Title {k}</h1><div>{f'long text {k} ' * 40}</div></body>")
            for k in range(3)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n\n")[0] for r in got} == {k: f"Title {k}" for k in range(3)}


def test_page_text_reads_each_template_of_a_host_from_its_own_region(spark):
    rows = [(k, "https://a.example/x", f"<body><div class=top>story {k} {'and more ' * 20}</div></body>")
            for k in range(40)]
    rows += [(k, "https://a.example/y", f"<body><div class=top>teaser {k}</div><div class=text>report {k}</div></body>")
             for k in range(40, 42)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got if r.page_id >= 40} == {k: f"teaser {k}\n\nreport {k}" for k in (40, 41)}


def test_page_text_takes_names_as_a_whole(spark):
    bodies = ["<body class='single has-sidebar'><div class='with-comments'><p>text {k}</p></div>"
              "<div class='comment-list'>first!</div><div id=left-sidebar>links</div></body>",
              "<body><article><header><h1>Head {k}</h1></header><section id=related-work>text {k}</section>"
              "<div class=related-posts>more {k}</div></article></body>",
              "<body>" + "<div>" * 250 + "text {k}<nav>menu {k}</nav><p>end {k}" + "</div>" * 250 + "</body>"]
    rows = [(10 * n + k, f"https://{n}.example/x", body.format(k=k)) for n, body in enumerate(bodies) for k in range(3)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {10 * n + k: text.format(k=k) for n, text in enumerate(
        ["text {k}", "Head {k}\n\ntext {k}", "text {k}\n\nend {k}"]) for k in range(3)}


def test_page_text_leaves_out_what_all_pages_of_a_template_share(spark):
    rows = [(k, "https://a.example/x", f"<div class=top>Our site</div><div class=x><p>story {k}</p></div>") for k in range(4)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: f"story {k}" for k in range(4)}


def test_word_pairs_are_seated_share_by_share(spark, monkeypatch):
    # Made-up pairs: one follower each for the first words of five parts.
    kinds = word_model.PAIR_KINDS.items()
    rows = [(0, part, *(np.array([part + 1 if name == "context" else 1]).astype(kind).tobytes() for name, kind in kinds))
            for part in range(5)]
    written = []
    monkeypatch.setattr(word_model, "materialize", lambda spark, df, path: written.append(path) or materialize(spark, df, path))
    seated = word_model._seat_all(spark.createDataFrame(rows, word_model.PAIR_FIELDS), 5, word_model.Settings())
    assert len(written) == word_model.SHARES > 1
    assert sorted(r.part for r in seated.collect()) == [0, 1, 2, 3, 4]


def test_word_model_probabilities(spark, docs):
    got = by_id(word_model.score_texts(docs, F.col("doc_id") != 8), "n_tokens", "n_known", "train_tokens", "score")
    assert got[8][:2] == (10, 10) and got[3][:2] == (1, 1) and got[None][1] == 1
    assert all(row[3] < 0 for row in got.values())
    counts = np.random.default_rng(1).poisson(0.01, word_model.SYMBOLS ** 4)
    table = word_model.predictive_symbols(counts, word_model.Settings(burn_in=1, samples=1))
    assert np.allclose(table.reshape(-1, word_model.SYMBOLS).sum(axis=1), 1)
    assert word_model.score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_followers_of_a_word_share_out_its_customers():
    random_ = np.random.default_rng(4)
    n, context = random_.poisson(2, 300), np.arange(300) // 50
    lists = {"context": np.arange(6), "followers": np.full(6, 50), "splits": 1 + (np.arange(6) == 2),
             "high": np.arange(300), "low": np.arange(300), "n": n, "rarity": np.full(300, 20)}
    found = pa.table({"batch": [7], "part": [0]} | {
        k: [v.astype(word_model.PAIR_KINDS[k]).tobytes()] for k, v in lists.items()})
    seated = word_model.seat_pairs(found, word_model.Settings()).to_pylist()
    served, spare = (np.frombuffer(seated[0][name], np.float32) for name in ("served", "spare"))
    assert np.allclose(np.bincount(context, served) + spare[::50], np.bincount(context, n), atol=1e-3)
    assert seated[1]["batch"] is None and seated[1]["key"] == 2 and np.isclose(seated[1]["crowded"], spare[100])


def test_word_order_counts(spark, monkeypatch):
    monkeypatch.setattr(word_model, "BATCH_CHARS", 4000)
    random_ = random.Random(5)
    # Made-up texts: every word has three possible followers.
    rows = []
    for k in range(300):
        words = [random_.randrange(60)]
        for _ in range(40):
            words.append((words[-1] * 7 + random_.randrange(3)) % 60)
        rows.append((k, " ".join(f"w{w}" for w in words)))
        if k < 50:
            random_.shuffle(words)
            rows.append((k + 1000, " ".join(f"w{w}" for w in words)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    learn = (F.col("doc_id") >= 50) & (F.col("doc_id") < 1000)
    got = by_id(word_model.score_texts(table, learn), "score")
    assert all(got[k] > got[k + 1000] + 10 for k in range(50))
    monkeypatch.setattr(word_model, "CROWD", 20)
    split = by_id(word_model.score_texts(table, learn), "score")
    assert max(abs(got[k] - split[k]) for k in got) < 1
