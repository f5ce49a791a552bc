"""Jobs over business reviews and reviewer profiles.

Each job takes a session and the folder holding the input tables, runs one
analysis and returns its result as a DataFrame.  Jobs whose purpose includes an
output (a report, a quarantine, a table) write it under ``out_dir`` (a fresh
folder under ``spark.checkpoint.dir`` by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import reviews as ops
from agora.operators.tables import merge_new_keys, sql_over_tables as run_sql
from agora.plans._io import materialize, output_dir
from agora.plans._sql import PUNCT, STOP_LIST
from agora.sources.sinks import read_report, write_report
from agora.sources.json_records import parse_json_lines
from agora.sources.tables import SCHEMAS, read_table

# SQL statements (DuckDB dialect, tables as views) of what the jobs compute, used by the tests.
VALID_REVIEWS_SQL = """
SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
       any_value(stars) AS stars
FROM reviews
WHERE stars IS NOT NULL AND user_id <> '' AND business_id <> ''
GROUP BY review_id
"""

BUSINESS_AVG_RATING_SQL = f"""
SELECT business_id, avg(stars) AS avg_stars, count(*)::BIGINT AS n
FROM ({VALID_REVIEWS_SQL}) v GROUP BY business_id
"""

PESSIMISTIC_USERS_SQL = f"""
WITH v AS ({VALID_REVIEWS_SQL}),
a AS (SELECT business_id, avg(stars) AS m FROM v GROUP BY business_id),
s AS (SELECT v.user_id, floor(avg(a.m - v.stars) * 100 + 0.5 + 1e-9) / 100 AS pessimism_score
      FROM v JOIN a USING (business_id) WHERE v.stars < a.m GROUP BY v.user_id)
SELECT CAST(row_number() OVER (ORDER BY pessimism_score DESC, user_id) AS INTEGER) AS rank,
       user_id, pessimism_score
FROM s ORDER BY pessimism_score DESC, user_id LIMIT 100
"""

NEGATIVE_DESCRIPTORS_SQL = rf"""
WITH v AS (SELECT DISTINCT review_id, stars, text FROM reviews
           WHERE stars IS NOT NULL AND user_id <> '' AND business_id <> ''),
n AS (SELECT count(*) FILTER (WHERE stars < 3)::DOUBLE AS n_neg,
             count(*) FILTER (WHERE stars >= 3)::DOUBLE AS n_pos FROM v),
t AS (SELECT stars < 3 AS neg, unnest(regexp_extract_all(text, '[^\s]+')) AS tok FROM v),
c AS (SELECT neg, regexp_replace(lower(tok), '^[{PUNCT}]+|[{PUNCT}]+$', '', 'g') AS w FROM t),
d AS (SELECT neg, regexp_replace(w, '[{PUNCT}]', '', 'g') AS word FROM c
      WHERE w NOT IN ({STOP_LIST})),
e AS (SELECT word, count(*) FILTER (WHERE neg) AS c_neg, count(*) FILTER (WHERE NOT neg) AS c_pos
      FROM d WHERE word <> '' GROUP BY word),
s AS (SELECT word, floor((coalesce(c_neg / nullif(n_neg, 0), 0) - coalesce(c_pos / nullif(n_pos, 0), 0))
                         * 100000 + 0.5 + 1e-9) / 100000 AS probability_diff FROM e, n)
SELECT CAST(row_number() OVER (ORDER BY probability_diff DESC, word) AS INTEGER) AS rank,
       word, probability_diff
FROM s ORDER BY probability_diff DESC, word LIMIT 250
"""

NEGATIVE_DESCRIPTORS_REPORT_SQL = f"""
SELECT rank AS pos, word || ': ' || printf('%.5f', probability_diff) AS line FROM ({NEGATIVE_DESCRIPTORS_SQL})
"""

BUSINESS_RATING_HISTORY_SQL = f"""
WITH y AS (SELECT business_id, CAST(year(review_date) AS INTEGER) AS year, count(*)::BIGINT AS n,
                  sum(stars) AS total, avg(stars) AS avg_stars
           FROM (SELECT DISTINCT review_id, business_id, review_date, stars FROM reviews
                 WHERE stars IS NOT NULL AND user_id <> '' AND business_id <> '') GROUP BY ALL)
SELECT business_id, year, n, avg_stars, sum(total) OVER w / sum(n) OVER w AS avg_to_date,
       avg_stars - lag(avg_stars) OVER w AS change
FROM y WINDOW w AS (PARTITION BY business_id ORDER BY year)
"""

TOP_REVIEWERS_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT review_id)::BIGINT AS n FROM reviews
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM u ORDER BY n DESC, user_id LIMIT 10
"""

REVIEWS_WITH_USER_NAMES_SQL = """
SELECT r.review_id, r.user_id, m.name, r.business_id, r.stars
FROM (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews) r
JOIN members m ON r.user_id = m.user_id
"""

MAX_FUNNY_2012_COHORT_SQL = """
SELECT max(funny)::BIGINT AS max_funny FROM reviews
WHERE user_id IN (SELECT user_id FROM members WHERE yelping_since LIKE '2012-%')
"""

PROLIFIC_LOCAL_CRITICS_SQL = """
SELECT DISTINCT r.user_id FROM reviews r
WHERE r.user_id IS NOT NULL
  AND r.user_id IN (SELECT user_id FROM reviews WHERE stars = 1.0)
  AND r.user_id IN (SELECT user_id FROM members WHERE review_count > 250)
  AND r.user_id IN (SELECT rr.user_id FROM reviews rr JOIN businesses b USING (business_id)
                    WHERE b.city = 'Champaign' AND b.state = 'IL')
"""

HEAD_SUBSET_SQL = """
SELECT * FROM reviews ORDER BY review_id LIMIT 100
"""

DEDUPE_REVIEWS_SQL = """
SELECT DISTINCT * FROM reviews
"""

# A user query over the registered tables: reviews and mean rating per state.
STATE_REVIEWS_SQL = """
SELECT b.state, count(*) AS reviews, avg(r.stars) AS avg_stars
FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews) r
JOIN businesses b ON r.business_id = b.business_id
WHERE r.stars IS NOT NULL
GROUP BY b.state
"""

SQL_OVER_TABLES_SQL = STATE_REVIEWS_SQL

LABEL_SENTIMENT_SQL = """
SELECT review_id, any_value(stars) AS stars,
       CASE WHEN any_value(stars) > 2.5 THEN 0.0 ELSE 1.0 END::DOUBLE AS label,
       CASE WHEN any_value(stars) > 2.5 THEN 'positive' ELSE 'negative' END AS sentiment
FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL AND text <> ''
GROUP BY review_id
"""


def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "reviews")


def valid_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews fit for rating jobs; the rest are written to a quarantine folder.

    Writes ``<out>/reviews`` (the valid, de-duplicated rows) and
    ``<out>/quarantine`` (rows missing a rating, author or business).
    """
    out = output_dir(spark, out_dir, "valid_reviews")
    reviews = _reviews(spark, data_dir)
    ops.invalid_reviews(reviews).write.mode("error").parquet(f"{out}/quarantine")
    return materialize(spark, ops.valid_reviews(reviews), f"{out}/reviews")


def business_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's mean rating recomputed from its valid reviews."""
    return ops.business_avg_rating(ops.valid_reviews(_reviews(spark, data_dir)))


def pessimistic_users(spark: SparkSession, data_dir: str, k: int = 100,
                      out_dir: str | None = None) -> DataFrame:
    """The ``k`` users who rate furthest below business averages.

    Writes ``<out>/result`` (Parquet) and ``<out>/report``, one ordered text file
    of ``user_id: score`` lines.
    """
    out = output_dir(spark, out_dir, "pessimistic_users")
    result = materialize(spark, ops.pessimistic_users(ops.valid_reviews(_reviews(spark, data_dir)), k),
                         f"{out}/result")
    lines = result.select("rank", F.format_string("%s: %.2f", "user_id", "pessimism_score")
                          .alias("line"))
    write_report(lines, f"{out}/report", "line", ["rank"])
    return result


def negative_descriptors(spark: SparkSession, data_dir: str, k: int = 250) -> DataFrame:
    """The ``k`` words most over-represented in negative reviews."""
    reviews = _reviews(spark, data_dir)
    return ops.negative_descriptors(reviews.filter(ops.valid_review_filter()), k)


def negative_descriptors_report(spark: SparkSession, data_dir: str, k: int = 250,
                                out_dir: str | None = None) -> DataFrame:
    """The words most typical of negative reviews as one ordered text file of ``word: difference``.

    Writes ``<out>/report`` and returns it as read back: ``(pos, line)``.
    """
    out = output_dir(spark, out_dir, "negative_descriptors_report")
    lines = negative_descriptors(spark, data_dir, k).select(
        "rank", F.format_string("%s: %.5f", "word", "probability_diff").alias("line"))
    write_report(lines, f"{out}/report", "line", ["rank"])
    return read_report(spark, f"{out}/report")


def business_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each business's rating develops from year to year."""
    return ops.business_rating_history(_reviews(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most reviews."""
    return ops.top_reviewers(_reviews(spark, data_dir), k)


def reviews_with_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with its author's name."""
    return ops.reviews_with_user_names(_reviews(spark, data_dir),
                                       read_table(spark, data_dir, "members"))


def max_funny_2012_cohort(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """Highest funny count on a review by a member who joined in ``year``."""
    return ops.max_funny_by_cohort(_reviews(spark, data_dir),
                                   read_table(spark, data_dir, "members"), year)


def prolific_local_critics(spark: SparkSession, data_dir: str, city: str = "Champaign",
                           state: str = "IL", more_than: int = 250) -> DataFrame:
    """Users with a 1-star review, over ``more_than`` reviews and a review in the city."""
    return ops.prolific_local_critics(_reviews(spark, data_dir),
                                      read_table(spark, data_dir, "members"),
                                      read_table(spark, data_dir, "businesses"),
                                      city, state, more_than)


def head_subset(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` reviews by ``review_id``, for development runs."""
    return ops.head_subset(_reviews(spark, data_dir), n)


def distinct_business_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct users who reviewed businesses."""
    return ops.distinct_reviewers_approx(_reviews(spark, data_dir))


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews labelled positive (0.0) or negative (1.0) from their stars."""
    return ops.labelled_reviews(_reviews(spark, data_dir), columns=()).select(
        "review_id", "stars", "label", "sentiment")


def dedupe_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the delivered reviews into a review table keyed by ``review_id``.

    The table lives at ``<out>/reviews``; merging the same rows again (a repeated
    delivery or a rerun after a failure) adds nothing.
    """
    out = output_dir(spark, out_dir, "dedupe_reviews")
    return merge_new_keys(_reviews(spark, data_dir), f"{out}/reviews", "review_id")


def sql_over_tables(spark: SparkSession, data_dir: str, sql: str = STATE_REVIEWS_SQL,
                    args: dict | None = None) -> DataFrame:
    """Register the review tables by name and run a user's SQL over them.

    Registered names: ``reviews``, ``members``, ``businesses``, ``checkins``.
    """
    tables = {name: read_table(spark, data_dir, name)
              for name in ("reviews", "members", "businesses", "checkins")}
    return run_sql(spark, tables, sql, args)


def ingest_review_json(spark: SparkSession, lines: DataFrame, out_dir: str | None = None
                       ) -> DataFrame:
    """Parse delivered JSON review lines ``(file, line)`` into the typed review table.

    Writes the records to ``<out>/reviews`` and lines that are not valid review
    objects to ``<out>/quarantine`` (``file, line``); returns the records.
    Repeated lines stay repeated records, as in the delivered files.
    """
    out = output_dir(spark, out_dir, "ingest_review_json")
    records, quarantine = parse_json_lines(lines, SCHEMAS["reviews"])
    quarantine.write.mode("error").parquet(f"{out}/quarantine")
    return materialize(spark, records, f"{out}/reviews")
