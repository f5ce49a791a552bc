"""Rating jobs over business reviews and reviewer profiles.

Review rows that share a ``review_id`` are copies of one review (a repeated
delivery), so a job de-duplicates with ``distinct`` over the columns it uses:
one row per review, as a hash aggregation without buffers.

Shuffle plan, in general: reviews are first de-duplicated (hashed on the review
columns, a uniform key), then grouped by business or user with map-side partial
aggregation, so a business or member holding a large share of all reviews is
combined inside each task rather than sent to one.  Joins of review rows with
per-business or per-user summaries are left to Spark: the summary side is
broadcast when its measured size is under the broadcast threshold, and otherwise
a sort-merge join with adaptive skew splitting is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.numeric import round_half_up
from agora.functions.stopwords import ENGLISH_STOP_WORDS
from agora.functions.text import whitespace_tokens
from agora.operators.common import non_empty, top_k
from agora.operators.text import clean_word_rows


def valid_review_filter():
    """Rating, author and business present (empty strings count as missing)."""
    return F.col("stars").isNotNull() & non_empty("user_id") & non_empty("business_id")


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """``(review_id, user_id, business_id, stars)`` for reviews fit for rating jobs.

    Rows missing a rating, author or business are dropped; repeated deliveries
    of one ``review_id`` count once.  Rows sharing a ``review_id`` are copies of
    one review, so removing repeated rows is the same as keeping one row per
    id; as a plain ``distinct`` it is a hash aggregation without buffers, and
    jobs that use the valid reviews twice (averages joined back to reviews)
    share one scan and shuffle of it.
    """
    return (reviews.select("review_id", "user_id", "business_id", "stars")
            .filter(valid_review_filter())
            .distinct())


def invalid_reviews(reviews: DataFrame) -> DataFrame:
    """The rows :func:`valid_reviews` leaves out for a missing rating, author or business."""
    return reviews.filter(~F.coalesce(valid_review_filter(), F.lit(False)))


def business_avg_rating(valid: DataFrame) -> DataFrame:
    """``(business_id, avg_stars, n)`` recomputed from valid reviews."""
    return valid.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"),
                                            F.count(F.lit(1)).alias("n"))


def business_rating_history(reviews: DataFrame) -> DataFrame:
    """``(business_id, year, n, avg_stars, avg_to_date, change)`` from valid reviews.

    ``avg_to_date`` weighs every review up to the end of the year alike; ``change`` is
    the difference to the last year with reviews, null in the first.  The windows see
    one row per business and year.
    """
    yearly = (reviews.filter(valid_review_filter())
              .select("review_id", "business_id", F.year("review_date").alias("year"), "stars").distinct()
              .groupBy("business_id", "year")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"), F.avg("stars").alias("avg_stars")))
    years = Window.partitionBy("business_id").orderBy("year")
    to_date = years.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select("business_id", "year", "n", "avg_stars",
                         (F.sum("total").over(to_date) / F.sum("n").over(to_date)).alias("avg_to_date"),
                         (F.col("avg_stars") - F.lag("avg_stars").over(years)).alias("change"))


def pessimism_scores(valid: DataFrame) -> DataFrame:
    """``(user_id, pessimism_score)`` for every user with a below-average review.

    The shortfall of a review is its business's mean rating (the user's own
    review included) minus its stars, taken over reviews strictly below the
    mean; the score is the user's mean shortfall, rounded half up to 2 decimals.
    """
    avg = business_avg_rating(valid).select("business_id", "avg_stars")
    below = (valid.join(avg, "business_id")
             .filter(F.col("stars") < F.col("avg_stars"))
             .select("user_id", (F.col("avg_stars") - F.col("stars")).alias("shortfall")))
    return below.groupBy("user_id").agg(
        round_half_up(F.avg("shortfall"), 2).alias("pessimism_score"))


def pessimistic_users(valid: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, user_id, pessimism_score)``: the ``k`` highest scores, ties by user."""
    return top_k(pessimism_scores(valid), k,
                 [F.col("pessimism_score").desc(), F.col("user_id").asc()]) \
        .select("rank", "user_id", "pessimism_score")


def negative_descriptors(valid_with_text: DataFrame, k: int = 250,
                         stop_words=ENGLISH_STOP_WORDS, negative_below: float = 3.0) -> DataFrame:
    """``(rank, word, probability_diff)``: words over-represented in negative reviews.

    For a word, P(class) is its occurrences in that class divided by the
    number of reviews in the class (reviews with no words still count), and the
    difference is P(negative) - P(positive), rounded half up to 5 decimals.
    Repeated deliveries of a review count once.
    Class sizes are one aggregated row, read by the per-word rates as one
    scalar subquery.
    """
    neg = (F.col("stars") < negative_below).alias("neg")
    labelled = valid_with_text.select("review_id", neg, "text").distinct()
    totals = valid_with_text.select("review_id", neg).distinct().agg(F.struct(F.count_if(F.col("neg")).alias("n_neg"),
                                   F.count_if(~F.col("neg")).alias("n_pos"))).scalar()
    tokens = labelled.select("neg", F.explode(whitespace_tokens(F.col("text"))).alias("word"))
    per_word = (clean_word_rows(tokens, "word", stop_words)
                .groupBy("word")
                .agg(F.count_if(F.col("neg")).alias("c_neg"),
                     F.count_if(~F.col("neg")).alias("c_pos")))
    rate_neg = F.coalesce(F.try_divide(F.col("c_neg"), totals.getField("n_neg")), F.lit(0.0))
    rate_pos = F.coalesce(F.try_divide(F.col("c_pos"), totals.getField("n_pos")), F.lit(0.0))
    scored = per_word.select("word", round_half_up(rate_neg - rate_pos, 5).alias("probability_diff"))
    return top_k(scored, k, [F.col("probability_diff").desc(), F.col("word").asc()]) \
        .select("rank", "word", "probability_diff")


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, user_id, n)``: users with the most distinct reviews, ties by user."""
    per_user = (reviews.select("review_id", "user_id").filter(F.col("user_id").isNotNull())
                .distinct()
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return top_k(per_user, k, [F.col("n").desc(), F.col("user_id").asc()]) \
        .select("rank", "user_id", "n")


def reviews_with_user_names(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """``(review_id, user_id, name, business_id, stars)``: reviews with their author's name.

    An inner equi-join on ``user_id``; reviews of unknown or null users drop out.
    Member profiles are at most one row per user, so a prolific author's rows
    meet a single profile row (split by adaptive skew handling if needed).
    """
    r = reviews.select("review_id", "user_id", "business_id", "stars") \
        .filter(F.col("user_id").isNotNull()).distinct()
    m = members.select("user_id", "name")
    return r.join(m, "user_id").select("review_id", "user_id", "name", "business_id", "stars")


def max_funny_by_cohort(reviews: DataFrame, members: DataFrame, year: int = 2012) -> DataFrame:
    """``(max_funny)``: the highest funny count on a review by a member who joined in ``year``.

    A member joined in ``year`` when ``yelping_since`` starts with those four
    digits and a dash.  Repeated review rows cannot change a maximum, so no
    de-duplication is needed; the cohort is applied as a left-semi join.
    """
    cohort = members.filter(F.col("yelping_since").startswith(f"{year:04d}-")).select("user_id")
    return (reviews.select("user_id", "funny").join(cohort, "user_id", "left_semi")
            .agg(F.max("funny").alias("max_funny")))


def prolific_local_critics(reviews: DataFrame, members: DataFrame, businesses: DataFrame,
                           city: str = "Champaign", state: str = "IL",
                           more_than: int = 250, stars: float = 1.0) -> DataFrame:
    """``(user_id)``: users with a ``stars`` review, a profile count over ``more_than``
    and a review of a business in ``city``, ``state`` (three independent conditions).

    Each condition reduces to a distinct set of user ids; the sets are combined
    with left-semi joins, so no review row is ever paired with another.
    """
    r = reviews.select("user_id", "business_id", "stars").filter(F.col("user_id").isNotNull())
    harsh = r.filter(F.col("stars") == stars).select("user_id").distinct()
    prolific = members.filter(F.col("review_count") > more_than).select("user_id")
    local_biz = businesses.filter((F.col("city") == city) & (F.col("state") == state)) \
        .select("business_id")
    local = r.join(local_biz, "business_id", "left_semi").select("user_id").distinct()
    return (harsh.join(prolific, "user_id", "left_semi")
            .join(local, "user_id", "left_semi"))


def head_subset(reviews: DataFrame, n: int = 100, order: str = "review_id") -> DataFrame:
    """The first ``n`` rows by ``order`` (byte order for strings), repeats kept."""
    return reviews.orderBy(F.col(order).asc()).limit(n)


def distinct_reviewers_approx(reviews: DataFrame, lg_k: int = 16) -> DataFrame:
    """``(reviewers)``: HyperLogLog estimate of distinct non-null ``user_id``.

    Each task builds a DataSketches HLL sketch of its user ids and the sketches
    are merged, so the count needs no shuffle of user ids.  With ``2^lg_k``
    buckets (lg_k 16: about 0.4% relative standard error) the estimate stays well
    within 2% of the exact count.  The sketch is one binary buffer, so it is
    cheap to build at any precision.
    """
    return reviews.agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
                       .cast("bigint").alias("reviewers"))


def labelled_reviews(reviews: DataFrame, positive_above: float = 2.5,
                     columns: tuple = ("text",)) -> DataFrame:
    """``(review_id, stars, columns..., label, sentiment)`` for distinct reviews with stars and text.

    Label 0.0 is positive (stars above ``positive_above``), 1.0 negative.  ``columns``
    are names or expressions computed before repeated deliveries are removed, so a job
    that needs no text, or only a figure of it, doesn't shuffle the text.  The rows
    are partitioned by ``review_id``.
    """
    base = (reviews
            .filter(F.col("stars").isNotNull() & F.col("text").isNotNull() & (F.col("text") != ""))
            .select("review_id", "stars", *columns).repartition("review_id").distinct())
    label = F.when(F.col("stars") > positive_above, F.lit(0.0)).otherwise(F.lit(1.0))
    return (base.withColumn("label", label)
            .withColumn("sentiment", F.when(F.col("label") == 0.0, F.lit("positive"))
                        .otherwise(F.lit("negative"))))
