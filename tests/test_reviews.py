import os

from pyspark.sql import Row

from agora.operators import reviews as ops
from agora.plans import reviews as jobs
from result_rows import assert_same, duckdb_rows, rows_of


def test_pessimistic_users_golden(spark):
    # business x rated u1=1, u2=5, u3=3 and business y rated u1=4, u2=5: only u1, with 1.25
    df = spark.createDataFrame(
        [("r1", "u1", "x", 1.0), ("r2", "u2", "x", 5.0), ("r3", "u3", "x", 3.0),
         ("r4", "u1", "y", 4.0), ("r5", "u2", "y", 5.0), ("r5", "u2", "y", 5.0),
         ("r6", "", "y", 1.0), ("r7", "u9", None, 1.0), ("r8", "u9", "y", None)],
        "review_id string, user_id string, business_id string, stars double")
    out = ops.pessimistic_users(ops.valid_reviews(df)).collect()
    assert [(r.rank, r.user_id, r.pessimism_score) for r in out] == [(1, "u1", 1.25)]


def test_pessimistic_users_matches_sql(spark, sf001, tmp_out):
    got = jobs.pessimistic_users(spark, sf001, out_dir=tmp_out)
    assert_same(rows_of(got), duckdb_rows(jobs.PESSIMISTIC_USERS_SQL, sf001, ["reviews"]))
    report = spark.read.text(f"{tmp_out}/report").collect()
    ranked = got.orderBy("rank").collect()
    assert [r.value for r in report] == [f"{r.user_id}: {r.pessimism_score:.2f}" for r in ranked]
    assert len([f for f in os.listdir(f"{tmp_out}/report") if f.startswith("part-")]) == 1


def test_valid_reviews_and_avg_rating(spark, sf001, tmp_out):
    got = jobs.valid_reviews(spark, sf001, out_dir=tmp_out)
    assert_same(rows_of(got.select("review_id", "user_id", "business_id", "stars")),
                duckdb_rows(jobs.VALID_REVIEWS_SQL, sf001, ["reviews"]))
    assert got.count() == got.select("review_id").distinct().count()
    quarantine = spark.read.parquet(f"{tmp_out}/quarantine")
    assert quarantine.filter("stars IS NOT NULL AND user_id <> '' AND business_id <> ''").count() == 0
    assert_same(rows_of(jobs.business_avg_rating(spark, sf001)),
                duckdb_rows(jobs.BUSINESS_AVG_RATING_SQL, sf001, ["reviews"]))


def test_simple_review_queries_match_sql(spark, sf001):
    cases = [
        (jobs.top_reviewers(spark, sf001), jobs.TOP_REVIEWERS_SQL, ["reviews"]),
        (jobs.reviews_with_user_names(spark, sf001), jobs.REVIEWS_WITH_USER_NAMES_SQL,
         ["reviews", "members"]),
        (jobs.max_funny_2012_cohort(spark, sf001), jobs.MAX_FUNNY_2012_COHORT_SQL,
         ["reviews", "members"]),
        (jobs.prolific_local_critics(spark, sf001), jobs.PROLIFIC_LOCAL_CRITICS_SQL,
         ["reviews", "members", "businesses"]),
        (jobs.head_subset(spark, sf001), jobs.HEAD_SUBSET_SQL, ["reviews"]),
        (jobs.label_sentiment(spark, sf001), jobs.LABEL_SENTIMENT_SQL, ["reviews"]),
    ]
    for df, sql, tables in cases:
        assert_same(rows_of(df), duckdb_rows(sql, sf001, tables))


def test_negative_descriptors_golden(spark):
    # (1 star, "Cold, cold soup"), (2, "the"), (3, "soup"): cold 1.0, soup -0.5
    df = spark.createDataFrame(
        [("a", "u", "b", 1.0, "Cold, cold soup"), ("b", "u", "b", 2.0, "the"),
         ("c", "u", "b", 3.0, "soup")],
        "review_id string, user_id string, business_id string, stars double, text string")
    out = {r.word: r.probability_diff for r in ops.negative_descriptors(df).collect()}
    assert out == {"cold": 1.0, "soup": -0.5}


def test_max_funny_empty_cohort_is_null(spark):
    reviews = spark.createDataFrame([Row(user_id="u1", funny=3)])
    members = spark.createDataFrame([Row(user_id="u1", yelping_since="2012/05"),
                                     Row(user_id="u2", yelping_since=None)],
                                    "user_id string, yelping_since string")
    assert ops.max_funny_by_cohort(reviews, members).collect()[0].max_funny is None


def test_distinct_reviewers_approx_within_two_percent(spark, sf001):
    est = jobs.distinct_business_reviewers_approx(spark, sf001).collect()[0].reviewers
    exact = spark.read.parquet(f"{sf001}/reviews.parquet").filter("user_id IS NOT NULL") \
        .select("user_id").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_dedupe_reviews_is_idempotent(spark, sf001, tmp_out):
    from agora.operators.tables import merge_new_keys
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    first = rows_of(jobs.dedupe_reviews(spark, sf001, out_dir=tmp_out))
    assert first == duckdb_rows(jobs.DEDUPE_REVIEWS_SQL, sf001, ["reviews"])
    # delivering the rows again, in overlapping batches, changes nothing
    path = f"{tmp_out}/reviews"
    merge_new_keys(reviews.filter("stars >= 3"), path, "review_id")
    again = merge_new_keys(reviews, path, "review_id")
    assert rows_of(again) == first
    # batches merged one by one give the same table as one delivery
    other = f"{tmp_out}-batches/reviews"
    for cond in ["stars < 3", "stars IS NULL", "stars >= 2"]:
        merge_new_keys(reviews.filter(cond), other, "review_id")
    assert rows_of(spark.read.parquet(other)) == first


def test_sql_over_tables(spark, sf001):
    got = jobs.sql_over_tables(spark, sf001)
    assert_same(rows_of(got), duckdb_rows(jobs.SQL_OVER_TABLES_SQL, sf001, ["reviews", "businesses"]))
    n = jobs.sql_over_tables(spark, sf001, "SELECT count(*) AS n FROM members WHERE fans > :f",
                             {"f": 10}).collect()[0].n
    assert n == spark.read.parquet(f"{sf001}/members.parquet").filter("fans > 10").count()


def test_valid_records_drops_null_empty_and_zero(spark):
    from agora.operators.common import valid_records
    df = spark.createDataFrame(
        [("a", 4.0, "ok"), ("", 4.0, "empty id"), (None, 4.0, "null id"), ("b", 0.0, "zero"),
         ("c", None, "null stars"), ("d", 1.0, None)],
        "id string, stars double, text string")
    got = sorted(tuple(r) for r in valid_records(df, ["id", "stars"], ["id", "stars", "text"]).collect())
    assert got == [("a", 4.0, "ok"), ("d", 1.0, None)]


def test_negative_descriptors_match_sql(spark, sf001):
    assert_same(rows_of(jobs.negative_descriptors(spark, sf001)),
                duckdb_rows(jobs.NEGATIVE_DESCRIPTORS_SQL, sf001, ["reviews"]))
