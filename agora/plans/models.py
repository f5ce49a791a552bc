"""Model jobs: review labels and splits, feature tables, classifiers and regression.

Classifier jobs write their confusion matrix (``<out>/confusion``, with named
``actual`` and ``predicted`` axes), accuracy per split (``<out>/accuracy``) and
the fitted pipeline (``<out>/model``), and return the confusion matrix.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.numeric import hash_fraction
from agora.ml import recommend as rec
from agora.ml import text_models as tm
from agora.operators.reviews import labelled_reviews, valid_reviews
from agora.plans._io import materialize, output_dir
from agora.plans.products import product_records
from agora.sources.tables import read_table

# SQL statements (DuckDB dialect) of what the jobs compute, used by the tests.
_LABELLED = """
SELECT review_id, any_value(stars) AS stars, any_value(text) AS text,
       CASE WHEN any_value(stars) > 2.5 THEN 0.0 ELSE 1.0 END::DOUBLE AS label
FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL AND text <> ''
GROUP BY review_id
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT review_id,
       CASE WHEN CAST(('0x' || substr(md5('0:' || review_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM ({_LABELLED})
"""

TERM_FREQUENCIES_SQL = rf"""
SELECT review_id, term, count(*)::BIGINT AS tf
FROM (SELECT review_id, unnest(regexp_extract_all(lower(text), '[^\s]+')) AS term FROM ({_LABELLED}))
GROUP BY review_id, term
"""

TFIDF_WEIGHTS_SQL = f"""
WITH tf AS ({TERM_FREQUENCIES_SQL}),
n AS (SELECT count(*) AS n_docs FROM ({_LABELLED})),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.review_id, tf.term, tf.tf,
       tf.tf * CASE WHEN d.df >= 5 THEN ln((n.n_docs + 1) / (d.df + 1)) ELSE 0.0 END AS tfidf
FROM tf JOIN d USING (term), n
"""


def labelled(spark: SparkSession, data_dir: str, columns: tuple = ("text",)) -> DataFrame:
    """Labelled reviews (``review_id, stars, columns..., label, sentiment``)."""
    return labelled_reviews(read_table(spark, data_dir, "reviews"), columns=columns)


def split_reviews(spark: SparkSession, data_dir: str, train: float = 0.7, seed: int = 0,
                  columns: tuple = ("text",)) -> DataFrame:
    """Labelled reviews with their ``split``."""
    return tm.with_split(labelled(spark, data_dir, columns), "review_id", train, seed)


def train_test_split(spark: SparkSession, data_dir: str, train: float = 0.7, seed: int = 0
                     ) -> DataFrame:
    """Repeatable disjoint split of labelled reviews by a hash of the review id."""
    return split_reviews(spark, data_dir, train, seed, ()).select("review_id", "split")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts per labelled review, as a table."""
    return tm.term_frequencies(labelled(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str, min_doc_freq: int = 5) -> DataFrame:
    """TF-IDF of each term in each labelled review; rare terms weigh 0."""
    docs = labelled(spark, data_dir)
    return tm.tfidf(tm.term_frequencies(docs), docs, "review_id", min_doc_freq)


def _write_reports(spark, preds: DataFrame, out: str) -> DataFrame:
    confusion = materialize(spark, tm.confusion_matrix(preds), f"{out}/confusion")
    accuracy = confusion.groupBy("split").agg(
        (F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
         / F.sum("n")).alias("accuracy"), F.sum("n").alias("n"))
    accuracy.write.mode("error").parquet(f"{out}/accuracy")
    return confusion


def _fit_features(data: DataFrame, estimator, text: str, key: str, num_features: int,
                  idf_scope: str = "train"):
    """Featurize once and fit ``estimator`` on the training split.

    Returns ``(model, fitted, rows)``: the whole pipeline model, the fitted
    estimator and the persisted feature rows ``(key, split, label, features)``,
    which the caller scores and then unpersists.
    """
    features, rows = tm.featurize(data, text, num_features, [key, "split", "label"], idf_scope=idf_scope)
    fitted = estimator.fit(rows.filter(F.col("split") == "train"))
    return tm.with_estimator(features, fitted), fitted, rows


def _classify(spark, data: DataFrame, estimator, text: str, key: str, out: str,
              label_shift: float = 0.0, cast: str = "double",
              num_features: int = tm.NUM_FEATURES, idf_scope: str = "train") -> DataFrame:
    """Fit ``estimator`` on the training split, save it, and report both splits.

    The text is featurized once (feature stages fitted on the training split)
    and the persisted vectors serve both the fit and the scoring of every row.
    """
    model, fitted, rows = _fit_features(data, estimator, text, key, num_features, idf_scope)
    try:
        model.save(f"{out}/model")
        preds = fitted.transform(rows).select(
            key, "split", (F.col("label") + label_shift).cast(cast).alias("actual"),
            (F.col("prediction") + label_shift).cast(cast).alias("predicted"))
        return _write_reports(spark, preds, out)
    finally:
        rows.unpersist()


def sentiment_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         idf_scope: str = "train") -> DataFrame:
    """Binary positive/negative classifier of review text, trained on 70% of reviews.

    Logistic regression over hashed TF-IDF features; on these reviews it beats
    multinomial Naive Bayes, which mostly predicts the majority class.  ``idf_scope``
    "all" fits the term weights on all reviews instead of the training reviews.
    """
    out = output_dir(spark, out_dir, "sentiment_classifier")
    return _classify(spark, split_reviews(spark, data_dir), tm.logistic(), "text",
                     "review_id", out, idf_scope=idf_scope)


def idf_scope_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(idf_scope, split, accuracy, n)``: what it changes when term weights also know the test reviews.

    Trains :func:`sentiment_classifier` with both scopes; each has its reports and model in
    ``<out>/<idf_scope>``.
    """
    out = output_dir(spark, out_dir, "idf_scope_comparison")
    reports = []
    for scope in ("train", "all"):
        sentiment_classifier(spark, data_dir, f"{out}/{scope}", scope)
        reports.append(spark.read.parquet(f"{out}/{scope}/accuracy")
                       .select(F.lit(scope).alias("idf_scope"), "split", "accuracy", "n"))
    return reports[0].union(reports[1])


def star_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-class star classifier on review text, trained on 70% of reviews.

    Spark's classifiers number classes from 0, so stars 1-5 are shifted to 0-4
    for fitting and shifted back in the report.
    """
    out = output_dir(spark, out_dir, "star_classifier")
    data = split_reviews(spark, data_dir).withColumn("label", F.col("stars") - 1.0)
    return _classify(spark, data, tm.naive_bayes(model_type="complement"), "text", "review_id",
                     out, label_shift=1.0)


def predict_labels(spark: SparkSession, data_dir: str, model_path: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Score all labelled reviews with a sentiment model; written to ``<out>/predictions``.

    With ``model_path`` the saved pipeline of :func:`sentiment_classifier` is
    loaded; without it the model is fitted here exactly as that job fits it, so
    the scores reproduce its confusion matrix.
    """
    out = output_dir(spark, out_dir, "predict_labels")
    data = split_reviews(spark, data_dir)
    if model_path:
        preds = PipelineModel.load(model_path).transform(data)
        rows = None
    else:
        _, fitted, rows = _fit_features(data, tm.logistic(), "text", "review_id", tm.NUM_FEATURES)
        preds = fitted.transform(rows)
    try:
        return materialize(spark, preds.select("review_id", F.col("label").alias("actual"),
                                               F.col("prediction").alias("predicted")),
                           f"{out}/predictions")
    finally:
        if rows is not None:
            rows.unpersist()


def _product_text(spark, data_dir, train=0.8, seed=0):
    records = (product_records(spark, data_dir)
               .filter(F.col("Score").isNotNull()
                       & (F.col("Summary").isNotNull() | F.col("Text").isNotNull()))
               .withColumn("doc", F.concat_ws(" ", "Summary", "Text")))
    return tm.with_split(records, "Id", train, seed)


def product_polarity_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None
                                ) -> DataFrame:
    """Positive (score 3+) or negative product reviews from summary and text, 80/20 split."""
    out = output_dir(spark, out_dir, "product_polarity_classifier")
    data = _product_text(spark, data_dir).withColumn(
        "label", F.when(F.col("Score") >= 3, F.lit(0.0)).otherwise(F.lit(1.0)))
    return _classify(spark, data, tm.logistic(), "doc", "Id", out)


def product_score_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Product review score 1-5 from summary and text, 80/20 split."""
    out = output_dir(spark, out_dir, "product_score_classifier")
    data = _product_text(spark, data_dir).withColumn("label", F.col("Score").cast("double") - 1.0)
    return _classify(spark, data, tm.naive_bayes(model_type="complement"), "doc", "Id", out,
                     label_shift=1.0, cast="int")


def helpfulness_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           num_features: int = 1 << 16) -> DataFrame:
    """Ridge regression of helpfulness from summary and text, with held-out error.

    The penalty is chosen on a slice of the training split; the model is then
    fitted on the whole training split.  The candidate penalties are fitted side
    by side, each with several dense vectors of ``num_features`` values per task,
    hence fewer hash buckets than the classifiers use.  Writes ``<out>/metrics``
    and ``<out>/model``; returns ``(split, rmse, explained_variance, n)``.
    """
    out = output_dir(spark, out_dir, "helpfulness_regression")
    records = (product_records(spark, data_dir)
               .withColumn("label", F.when(F.col("HelpfulnessDenominator") != 0,
                                           F.col("HelpfulnessNumerator").cast("double")
                                           / F.col("HelpfulnessDenominator")))
               .filter(F.col("label").isNotNull())
               .withColumn("doc", F.concat_ws(" ", "Summary", "Text")))
    data = tm.with_split(records, "Id", 0.8, 0).withColumn("key", F.col("Id"))
    features, rows = tm.featurize(data, "doc", num_features, ["key", "split", "label"])
    try:
        reg = tm.choose_ridge(rows, "label")
        fitted = tm.linear_regression(reg).fit(rows.filter(F.col("split") == "train"))
        tm.with_estimator(features, fitted).save(f"{out}/model")
        metrics = tm.regression_metrics(fitted.transform(rows), by=["split"])
        return materialize(spark, metrics, f"{out}/metrics")
    finally:
        rows.unpersist()


def recommend_businesses(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` businesses that each reviewer would probably rate highest among those they haven't reviewed.

    A tenth of the ratings is kept out of training.  Writes the model (``<out>/model``), its
    error on those ratings beside that of always predicting the training mean
    (``<out>/error``) and the recommendations (``<out>/recommendations``).
    """
    out = output_dir(spark, out_dir, "recommend_businesses")
    ratings = materialize(spark, valid_reviews(read_table(spark, data_dir, "reviews"))
                          .groupBy(F.col("user_id").alias("user"), F.col("business_id").alias("item"))
                          .agg(F.avg("stars").alias("stars")), f"{out}/ratings")
    held_out = hash_fraction(F.concat_ws("|", "user", "item")) < 0.1
    model = rec.fit(ratings, held_out)
    model.save(f"{out}/model")
    error = [F.sqrt(F.avg((F.col("stars") - guess) ** 2)) for guess in (F.col("predicted"), F.lit(model.mean))]
    (model.predict(ratings.where(held_out))
     .agg(F.count("*").alias("ratings"), error[0].alias("rmse"), error[1].alias("rmse_of_mean"))
     .write.mode("error").parquet(f"{out}/error"))
    best = rec.recommend(model, ratings.select("user", "item"), k)
    return materialize(spark, best.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("business_id"),
                                          F.col("predicted").alias("predicted_stars")), f"{out}/recommendations")
