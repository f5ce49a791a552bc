"""Text features, classifiers and regression for reviews.

Feature tables (term frequencies, TF-IDF) are plain DataFrames so they can be
inspected and joined; models are ``pyspark.ml`` pipelines of a whitespace
tokenizer, feature hashing, IDF and an estimator.  Every model is fitted on the
training split only, and the split is a hash of the record key, so it does not
depend on partitioning and a record keeps its split across runs.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.numeric import hash_fraction
from agora.functions.text import WHITESPACE_TOKEN, whitespace_tokens
from agora.ml.sizing import partitions_for, resized


# Hash buckets of text features; a million keeps collisions rare in large vocabularies.
NUM_FEATURES = 1 << 20


def with_split(df: DataFrame, key: str, train: float = 0.7, seed: int = 0,
               col: str = "split") -> DataFrame:
    """Add ``split`` = 'train' when the key's hash fraction is below ``train``, else 'test'."""
    return df.withColumn(col, F.when(hash_fraction(F.col(key), seed) < F.lit(train), F.lit("train"))
                         .otherwise(F.lit("test")))


def _counted(terms: Column) -> Column:
    """``term, tf`` of each different term of an array without nulls, as an array of structs.

    In the sorted terms every run of equal ones ends where the next differs.  One-element
    arrays name a value, which is then computed once a row.
    """
    def runs(words: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(0), F.size(words)),
                        lambda k: (k > 0) & ~F.get(words, k).eqNullSafe(F.get(words, k - 1)))
        return F.transform(F.array(ends), lambda ends: F.transform(ends, lambda end, at: F.struct(
            F.get(words, end - 1).alias("term"),
            (end - F.coalesce(F.get(ends, at - 1), F.lit(0))).cast("bigint").alias("tf"))))[0]

    return F.transform(F.array(F.sort_array(terms)), runs)[0]


def term_frequencies(docs: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """``(key, term, tf)``: counts of lower-cased whitespace tokens per document.

    Rows that share a key are one document.  Terms are counted inside its row, so a task never
    holds the terms of many documents.  Grouping by ``key`` reuses a partitioning by it when
    the input already has one (for example after de-duplicating on it).
    """
    whole = docs.groupBy(key).agg(F.array_join(F.collect_list(text), " ").alias("text"))
    return whole.select(key, F.inline(_counted(whitespace_tokens(F.lower("text")))))


def tfidf(tf: DataFrame, docs: DataFrame, key: str = "review_id", min_doc_freq: int = 5
          ) -> DataFrame:
    """``(key, term, tf, tfidf)`` with ``idf = ln((N + 1) / (df + 1))``, 0 below ``min_doc_freq``.

    Document frequencies are one row per term (partial aggregation absorbs
    terms found in nearly every document); ``N`` is a scalar subquery.  The join of term rows with their document frequency is
    left to Spark, which splits hot terms with adaptive skew handling.
    """
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs")).select("n_docs").scalar()
    doc_freq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = doc_freq.select("term", F.when(F.col("df") >= min_doc_freq,
                                         F.log((n_docs + 1) / (F.col("df") + 1)))
                          .otherwise(F.lit(0.0)).alias("idf"))
    return tf.join(idf, "term").select(key, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def text_pipeline(estimator, text: str = "text", num_features: int = NUM_FEATURES,
                  min_doc_freq: int = 5) -> Pipeline:
    """Tokenize (lower-cased whitespace tokens), hash, weight by IDF, then ``estimator``.

    Without an estimator the pipeline ends with the features.
    """
    stages = [
        RegexTokenizer(inputCol=text, outputCol="tokens", pattern=WHITESPACE_TOKEN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
    ]
    return Pipeline(stages=stages + ([estimator] if estimator is not None else []))


def featurizer(text: str = "text", num_features: int = NUM_FEATURES, min_doc_freq: int = 5
               ) -> Pipeline:
    """The feature stages of :func:`text_pipeline` alone (tokens, hashing, IDF)."""
    return text_pipeline(None, text, num_features, min_doc_freq)


def featurize(data: DataFrame, text: str, num_features: int, keep: list[str],
              split: str = "split", min_doc_freq: int = 5, rows_per_partition: int = 50_000,
              idf_scope: str = "train") -> tuple[PipelineModel, DataFrame]:
    """Fit the feature stages on the training rows and featurize every row.

    With ``idf_scope`` "all" the term weights are fitted on all rows instead, which lets
    the features know the held-out texts.

    Tokenizing and hashing need no fitting, so each document is tokenized once:
    the hashed term counts of all rows are cached, IDF is fitted on the cached
    training rows, and the weighted features are computed from the cache.
    Returns the fitted feature model and ``(keep..., features)`` for all rows,
    persisted in partitions sized by the row count (each fit iteration runs one
    task per partition), so that several estimators, the fit and the scoring all
    reuse it.  The caller unpersists the rows.
    """
    tokenize, hashing, idf = featurizer(text, num_features, min_doc_freq).getStages()
    counts = hashing.transform(tokenize.transform(data)).select(*keep, "tf").persist()
    try:
        n = counts.count()
        idf_model = idf.fit(counts if idf_scope == "all" else counts.filter(F.col(split) == "train"))
        features = idf_model.transform(counts).select(*keep, "features")
        rows = resized(features, partitions_for(n, rows_per_partition)).persist()
        rows.count()  # fill the cache once, before estimators read it (possibly concurrently)
    finally:
        counts.unpersist()
    return PipelineModel(stages=[tokenize, hashing, idf_model]), rows


def with_estimator(features: PipelineModel, fitted) -> PipelineModel:
    """One pipeline model of fitted feature stages followed by a fitted estimator."""
    return PipelineModel(stages=[*features.stages, fitted])


def naive_bayes(label: str = "label", model_type: str = "multinomial") -> NaiveBayes:
    """Naive Bayes with Laplace smoothing.

    ``complement`` Naive Bayes estimates each class from the documents of all
    other classes, which keeps a large majority class from swamping the
    smaller ones when classes are unbalanced (as star ratings are).
    """
    return NaiveBayes(featuresCol="features", labelCol=label, smoothing=1.0, modelType=model_type)


def logistic(label: str = "label", reg: float = 0.01, family: str = "binomial",
             max_iter: int = 30) -> LogisticRegression:
    """Logistic regression with a light L2 penalty."""
    return LogisticRegression(featuresCol="features", labelCol=label, regParam=reg,
                              elasticNetParam=0.0, maxIter=max_iter, family=family)


def fit_on_train(pipeline: Pipeline, data: DataFrame, split: str = "split") -> PipelineModel:
    """Fit on the rows of the training split only."""
    return pipeline.fit(data.filter(F.col(split) == "train"))


def confusion_matrix(preds: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     split: str = "split") -> DataFrame:
    """``(split, actual, predicted, n)``: predictions counted per split and label pair."""
    return preds.groupBy(F.col(split).alias("split"), F.col(actual).alias("actual"),
                         F.col(predicted).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def classification_accuracy(preds: DataFrame, actual: str = "actual",
                            predicted: str = "predicted", split: str = "split") -> DataFrame:
    """``(split, accuracy, n)``: share of correct predictions per split."""
    return preds.groupBy(F.col(split).alias("split")).agg(
        F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"))


def majority_share(data: DataFrame, label: str = "label", split: str = "split") -> float:
    """Test-split accuracy of always predicting the most common training label."""
    train_counts = (data.filter(F.col(split) == "train").groupBy(label).count()
                    .orderBy(F.col("count").desc(), F.col(label).asc()).first())
    if train_counts is None:
        return 0.0
    test = data.filter(F.col(split) == "test").agg(
        F.avg((F.col(label) == F.lit(train_counts[label])).cast("double"))).first()[0]
    return float(test or 0.0)


def regression_metrics(preds: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """``(by..., rmse, explained_variance, n)`` in one aggregation pass.

    ``explained_variance`` is ``mean((prediction - mean(label))^2)`` (Spark's
    regression evaluator's definition, not R squared), expanded as
    ``E[p^2] - 2 E[l] E[p] + E[l]^2`` so no second pass over the rows is needed.
    """
    by = by or []
    p, y = F.col(prediction).cast("double"), F.col(label).cast("double")
    agg = preds.groupBy(*by).agg(
        F.avg((p - y) ** 2).alias("mse"), F.avg(p * p).alias("pp"), F.avg(p).alias("mp"),
        F.avg(y).alias("my"), F.count(F.lit(1)).alias("n"))
    ev = F.col("pp") - 2 * F.col("my") * F.col("mp") + F.col("my") ** 2
    return agg.select(*by, F.sqrt("mse").alias("rmse"),
                      F.greatest(ev, F.lit(0.0)).alias("explained_variance"), "n")


def linear_regression(reg: float, label: str = "label") -> LinearRegression:
    """Least squares with an L2 penalty (ridge)."""
    return LinearRegression(featuresCol="features", labelCol=label, regParam=reg,
                            elasticNetParam=0.0, maxIter=100, standardization=True)


def choose_ridge(rows: DataFrame, label: str, regs=(0.3, 3.0, 30.0), holdout: float = 0.25,
                 seed: int = 7, key: str = "key"):
    """Pick the ridge penalty by error on a hash-chosen slice of the training rows.

    ``rows`` are featurized rows with ``split``.  Only training rows are used: a
    quarter of them (by a second hash of the key) validates each candidate
    penalty.  The candidates are fitted as concurrent Spark jobs.  Returns the
    chosen penalty.
    """
    train = rows.filter(F.col("split") == "train")
    inner = with_split(train, key, 1.0 - holdout, seed, col="inner")
    fit_rows = inner.filter(F.col("inner") == "train")
    check = inner.filter(F.col("inner") == "test")

    def error(reg: float) -> float:
        model = linear_regression(reg, label).fit(fit_rows)
        err = regression_metrics(model.transform(check), label).first()
        return math.inf if err is None or err["rmse"] is None else err["rmse"]

    with ThreadPoolExecutor(max_workers=len(regs)) as pool:
        errors = list(pool.map(error, regs))
    best, best_err = regs[-1], math.inf
    for reg, err in zip(regs, errors):
        if err < best_err:
            best, best_err = reg, err
    return best
