import corpus_pipeline


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(k, text, None, "x", 1) for k, text in enumerate(["some words", "", None, "!?"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 4
    assert corpus_pipeline.keep_known_languages(spark, docs.where("false"), "").count() == 0


def test_near_copies_of_very_long_lines_are_dropped(spark):
    # Made-up words, more than 18,000 different ones on one line.
    words = [chr(0x4E00 + k) for k in range(18_400)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-1]))], "doc_id bigint, text string")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {r.doc_id: len(r.text) for r in left.collect()} == {1: len(" ".join(words)), 2: 0}
