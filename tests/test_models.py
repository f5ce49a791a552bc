import math

import pytest
from pyspark.sql import functions as F

from agora.ml import text_models as tm
from agora.plans import models as jobs
from result_rows import assert_same, duckdb_rows, rows_of


@pytest.mark.parametrize("name", ["train_test_split", "term_frequencies", "tfidf_weights"])
def test_feature_tables_match_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001)
    assert_same(rows_of(got), duckdb_rows(getattr(jobs, name.upper() + "_SQL"), sf001, ["reviews"]))


def test_terms_are_counted_inside_each_document(spark):
    docs = spark.createDataFrame([("a", "To be or not to be"), ("b", " "), ("c", None), ("d", "x"), ("d", "X\ty"), (None, "z")],
                                 "review_id string, text string")
    found = tm.term_frequencies(docs)
    assert {tuple(r) for r in found.collect()} == {
        ("a", "to", 2), ("a", "be", 2), ("a", "or", 1), ("a", "not", 1), ("d", "x", 2), ("d", "y", 1), (None, "z", 1)}
    # A hash table of all terms of a task's documents would grow with the input.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")


def test_idf_golden(spark):
    # six documents: a term in five has idf ln(7/6); in four or in all six it has 0
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(
        ["a b c", "a b c", "a b c", "a b c", "a b", "a"])], "review_id string, text string")
    got = {(r.review_id, r.term): r.tfidf for r in tm.tfidf(tm.term_frequencies(docs), docs).collect()}
    assert math.isclose(got[("d0", "b")], math.log(7 / 6))
    assert got[("d0", "c")] == 0.0 and got[("d0", "a")] == 0.0


def test_split_is_stable_and_disjoint(spark, sf001):
    a = jobs.train_test_split(spark, sf001)
    b = jobs.train_test_split(spark, sf001).repartition(3)
    assert rows_of(a) == rows_of(b)
    assert a.count() == a.select("review_id").distinct().count()


def test_regression_metrics_golden(spark):
    df = spark.createDataFrame([(0.0, 0.25), (0.5, 0.5), (1.0, 1.5)], "label double, prediction double")
    r = tm.regression_metrics(df).collect()[0]
    assert math.isclose(r.rmse, 0.322749, abs_tol=1e-6)
    assert math.isclose(r.explained_variance, 0.354167, abs_tol=1e-6)


def _accuracy(cm, split):
    rows = [r for r in cm if r.split == split]
    return sum(r.n for r in rows if r.actual == r.predicted) / sum(r.n for r in rows)


def _majority(rows_train, rows_test):
    from collections import Counter
    top = sorted(Counter(rows_train).items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    return sum(1 for x in rows_test if x == top) / len(rows_test)


def test_sentiment_classifier(spark, sf001, tmp_out):
    cm = jobs.sentiment_classifier(spark, sf001, out_dir=tmp_out).collect()
    data = jobs.split_reviews(spark, sf001).select("split", "label").collect()
    assert sum(r.n for r in cm) == len(data)
    base = _majority([r.label for r in data if r.split == "train"],
                     [r.label for r in data if r.split == "test"])
    assert _accuracy(cm, "test") >= base + 0.02
    split = jobs.train_test_split(spark, sf001)
    saved = rows_of(spark.read.parquet(f"{tmp_out}/confusion"))
    preds = jobs.predict_labels(spark, sf001, model_path=f"{tmp_out}/model")
    assert rows_of(tm.confusion_matrix(preds.join(split, "review_id"))) == saved
    refit = jobs.predict_labels(spark, sf001, out_dir=tmp_out + "-refit")
    assert rows_of(tm.confusion_matrix(refit.join(split, "review_id"))) == saved


def test_star_classifier(spark, sf001, tmp_out):
    cm = jobs.star_classifier(spark, sf001, out_dir=tmp_out).collect()
    data = jobs.split_reviews(spark, sf001).select("split", "stars").collect()
    assert {r.predicted for r in cm} <= {1.0, 2.0, 3.0, 4.0, 5.0}
    base = _majority([r.stars for r in data if r.split == "train"],
                     [r.stars for r in data if r.split == "test"])
    assert _accuracy(cm, "test") >= base


def test_product_classifiers(spark, sf001, tmp_out):
    data = jobs._product_text(spark, sf001).select("split", "Score").collect()
    cm = jobs.product_score_classifier(spark, sf001, out_dir=tmp_out + "-score").collect()
    assert sum(r.n for r in cm) == len(data)
    base = _majority([r.Score for r in data if r.split == "train"],
                     [r.Score for r in data if r.split == "test"])
    assert _accuracy(cm, "test") >= base
    cm = jobs.product_polarity_classifier(spark, sf001, out_dir=tmp_out + "-pol").collect()
    pol = [(r.split, 0.0 if r.Score >= 3 else 1.0) for r in data]
    base = _majority([y for s, y in pol if s == "train"], [y for s, y in pol if s == "test"])
    assert _accuracy(cm, "test") >= base


def test_helpfulness_regression_beats_mean(spark, sf001, tmp_out):
    got = {r.split: r for r in jobs.helpfulness_regression(spark, sf001, out_dir=tmp_out).collect()}
    recs = jobs.product_records(spark, sf001).filter("HelpfulnessDenominator <> 0 AND "
                                                       "HelpfulnessNumerator IS NOT NULL")
    data = tm.with_split(recs.withColumn("y", F.col("HelpfulnessNumerator") / F.col("HelpfulnessDenominator")),
                         "Id", 0.8).select("split", "y").collect()
    train = [r.y for r in data if r.split == "train"]
    test = [r.y for r in data if r.split == "test"]
    mean = sum(train) / len(train)
    mean_rmse = math.sqrt(sum((y - mean) ** 2 for y in test) / len(test))
    assert got["test"].n == len(test)
    assert got["test"].rmse <= mean_rmse


def test_idf_scopes_compare_the_same_reviews(spark, sf0001):
    got = {(r.idf_scope, r.split): (r.accuracy, r.n) for r in jobs.idf_scope_comparison(spark, sf0001).collect()}
    assert {scope for scope, _ in got} == {"train", "all"}
    labelled = jobs.labelled(spark, sf0001).count()
    for split in {split for _, split in got}:
        assert got["train", split][1] == got["all", split][1]
    assert sum(n for (scope, _), (_, n) in got.items() if scope == "all") == labelled
    assert all(0 <= accuracy <= 1 for accuracy, _ in got.values())
