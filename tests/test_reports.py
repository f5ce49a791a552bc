"""Histories, indexes and reports against SQL, and rankings with ties, nulls and repeats by hand."""

import pytest

from agora.functions.text import hashtags, word_tokens
from agora.operators import products, reviews
from agora.plans import products as product_jobs
from agora.plans import reviews as review_jobs
from agora.sources.corpus import read_text_corpus
from result_rows import assert_same, duckdb_rows, rows_of


@pytest.mark.parametrize("jobs, name, table", [
    (review_jobs, "negative_descriptors_report", "reviews"), (review_jobs, "business_rating_history", "reviews"),
    
    
    (product_jobs, "merge_cross_posted_reviews", "product_review_lines")])
def test_jobs_match_sql(spark, sf001, jobs, name, table):
    got = getattr(jobs, name)(spark, sf001)
    assert_same(rows_of(got), duckdb_rows(getattr(jobs, f"{name.upper()}_SQL"), sf001, [table]))


def test_words_and_hashtags(spark):
    row = spark.createDataFrame([("don't! caf\u00e9 -- #One#two ##Three a#b",)], "t string").select(
        word_tokens("t").alias("w"), hashtags("t").alias("h")).first()
    assert row.w[:7] == ["don", "'", "t", "!", "caf\u00e9", "-", "-"] and row.h == ["one", "three"]


def test_reviewer_rankings(spark):
    # Made-up reviews: "a" and "b" tie, one review came twice, one has no author.
    rows = spark.createDataFrame(
        [("1", "b", "x", 1.0), ("2", "b", "x", 5.0), ("3", "a", "y", 1.0), ("4", "a", "x", 2.0), ("4", "a", "x", 2.0),
         ("5", None, "x", 1.0), ("6", "c", "x", 1.0)],
        "review_id string, user_id string, business_id string, stars double")
    assert rows_of(reviews.top_reviewers(rows, 2)) == [(1, "a", 2), (2, "b", 2)]
    members = spark.createDataFrame([("a", 251), ("b", 251), ("c", 250)], "user_id string, review_count bigint")
    places = spark.createDataFrame([("x", "Champaign", "IL"), ("y", "Urbana", "IL")],
                                   "business_id string, city string, state string")
    assert rows_of(reviews.prolific_local_critics(rows, members, places)) == [("a",), ("b",)]


def test_product_rankings(spark):
    rows = [(i, p, u, n, d, s) for i, (p, u, n, d, s) in enumerate(
        [("p", "v", 11, 11, 5), ("p", "u", 12, 12, 3), ("q", "u", 6, 12, 4), ("q", "v", None, 99, 4), ("r", None, 1, 10, 5)])]
    records = spark.createDataFrame(rows, "Id bigint, ProductId string, UserId string, HelpfulnessNumerator int, "
                                          "HelpfulnessDenominator int, Score int")
    assert rows_of(products.most_active_reviewer(records)) == [("u", 2)]
    assert rows_of(products.top_rated_products(records, more_than=1)) == [(1, "p", 4.0, 2), (2, "q", 4.0, 2)]
    assert rows_of(products.most_helpful_reviews(records)) == [(1, 1, 1.0, 12), (2, 0, 1.0, 11), (3, 2, 0.5, 12)]
