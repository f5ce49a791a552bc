"""Jobs over the food-review CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import products as ops
from agora.plans._io import materialize, output_dir
from agora.sources.product_reviews import parse_product_reviews as parse_lines
from agora.sources.tables import read_table

# SQL statements (DuckDB dialect) of what the jobs compute, used by the tests.
# RECORDS_SQL parses the lines as agora.sources.product_reviews does (RE2 needs
# no possessive quantifiers).
_FIELD = r'"(?:[^"]|"")*"|[^,"][^,]*|'
_NUM = r"CASE WHEN regexp_full_match(trim(f[{i}]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[{i}]) AS {t}) END"
_HEADER = "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text"

RECORDS_SQL = rf"""
WITH l AS (SELECT ',' || line AS p FROM product_review_lines WHERE line <> '{_HEADER}'),
r AS (SELECT list_transform(regexp_extract_all(p, ',({_FIELD})', 1),
               lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
      FROM l WHERE regexp_full_match(p, '(?:,(?:{_FIELD}))+'))
SELECT {_NUM.format(i=1, t='BIGINT')} AS Id, f[2] AS ProductId, f[3] AS UserId, f[4] AS ProfileName,
       {_NUM.format(i=5, t='INTEGER')} AS HelpfulnessNumerator,
       {_NUM.format(i=6, t='INTEGER')} AS HelpfulnessDenominator,
       {_NUM.format(i=7, t='INTEGER')} AS Score, {_NUM.format(i=8, t='BIGINT')} AS Time,
       f[9] AS Summary, f[10] AS Text
FROM r WHERE len(f) = 10
"""

PARSE_PRODUCT_REVIEWS_SQL = RECORDS_SQL

_HELPFULNESS = ("CASE WHEN HelpfulnessDenominator <> 0 THEN "
                "HelpfulnessNumerator::DOUBLE / HelpfulnessDenominator END")

HELPFULNESS_RATIO_SQL = f"""
SELECT Id, HelpfulnessNumerator, HelpfulnessDenominator, {_HELPFULNESS} AS helpfulness
FROM ({RECORDS_SQL})
"""

REVIEW_TEXT_BY_ID_SQL = f"SELECT Text FROM ({RECORDS_SQL}) WHERE Id = 22010"

PRODUCT_FIVE_STAR_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n FROM ({RECORDS_SQL}) WHERE ProductId = 'B000E5C1YE' AND Score = 5
"""

DISTINCT_PRODUCT_REVIEWERS_SQL = f"SELECT count(DISTINCT UserId)::BIGINT AS n FROM ({RECORDS_SQL})"

MOST_ACTIVE_REVIEWER_SQL = f"""
SELECT UserId, count(*)::BIGINT AS n FROM ({RECORDS_SQL}) WHERE UserId IS NOT NULL
GROUP BY UserId ORDER BY n DESC, UserId LIMIT 1
"""

TOP_RATED_PRODUCTS_SQL = f"""
WITH p AS (SELECT ProductId, avg(Score) AS avg_score, count(*)::BIGINT AS n FROM ({RECORDS_SQL})
           WHERE ProductId IS NOT NULL AND Score IS NOT NULL GROUP BY ProductId HAVING count(*) > 10)
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, n DESC, ProductId) AS INTEGER) AS rank,
       ProductId, avg_score, n
FROM p ORDER BY avg_score DESC, n DESC, ProductId LIMIT 10
"""

MOST_HELPFUL_REVIEWS_SQL = f"""
WITH h AS (SELECT Id, {_HELPFULNESS} AS helpfulness, HelpfulnessDenominator AS votes
           FROM ({RECORDS_SQL})
           WHERE HelpfulnessNumerator IS NOT NULL AND HelpfulnessDenominator > 10)
SELECT CAST(row_number() OVER (ORDER BY helpfulness DESC, votes DESC, Id) AS INTEGER) AS rank,
       Id, helpfulness, votes
FROM h ORDER BY helpfulness DESC, votes DESC, Id LIMIT 10
"""

REVIEW_HELPFULNESS_BY_PRODUCT_SQL = f"""
SELECT ProductId, count(*)::BIGINT AS n, count(h)::BIGINT AS voted, avg(h) AS avg_helpfulness,
       avg(Score) AS avg_score
FROM (SELECT *, {_HELPFULNESS} AS h FROM ({RECORDS_SQL})) WHERE ProductId IS NOT NULL
GROUP BY ProductId
"""


MERGE_CROSS_POSTED_REVIEWS_SQL = f"""
SELECT min(Id) AS Id, UserId, Time, Score, Summary, Text,
       coalesce(list(DISTINCT ProductId ORDER BY ProductId) FILTER (WHERE ProductId IS NOT NULL), []) AS ProductIds,
       count(*)::BIGINT AS records
FROM ({RECORDS_SQL}) GROUP BY UserId, Time, Score, Summary, Text
"""

PRODUCTS_REVIEWED_TOGETHER_SQL = f"""
WITH r AS (SELECT DISTINCT UserId, ProductId FROM ({RECORDS_SQL}) WHERE UserId IS NOT NULL AND ProductId IS NOT NULL),
c AS (SELECT a.ProductId, b.ProductId AS other_product, count(*)::BIGINT AS reviewers
      FROM r a JOIN r b ON a.UserId = b.UserId AND a.ProductId <> b.ProductId GROUP BY ALL)
SELECT ProductId, CAST(row_number() OVER w AS INTEGER) AS rank, other_product, reviewers FROM c
WINDOW w AS (PARTITION BY ProductId ORDER BY reviewers DESC, other_product)
QUALIFY row_number() OVER w <= 10
"""


def product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed food-review records (headers dropped, broken lines left out)."""
    records, _ = parse_lines(read_table(spark, data_dir, "product_review_lines"))
    return records


def parse_product_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Parse the CSV lines into typed records.

    Writes the typed table to ``<out>/records`` and lines without ten fields to
    ``<out>/quarantine`` (``file, line``).
    """
    out = output_dir(spark, out_dir, "parse_product_reviews")
    records, quarantine = parse_lines(read_table(spark, data_dir, "product_review_lines"))
    quarantine.write.mode("error").parquet(f"{out}/quarantine")
    return materialize(spark, records, f"{out}/records")


def _sql(spark: SparkSession, data_dir: str, view: str, text: str, args: dict) -> DataFrame:
    """Register the records as temporary view ``view`` and run a parameterised query on it."""
    product_records(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(text, args=args)


def review_text_by_id(spark: SparkSession, data_dir: str, review_id: int = 22010) -> DataFrame:
    """Text of the record(s) with ``Id`` = ``review_id``, by SQL over the registered table."""
    return _sql(spark, data_dir, "product_reviews",
                "SELECT Text FROM product_reviews WHERE Id = :id", {"id": review_id})


def product_five_star_count(spark: SparkSession, data_dir: str, product: str = "B000E5C1YE",
                            score: int = 5) -> DataFrame:
    """Number of records of ``product`` with ``score``, by SQL over the registered table."""
    return _sql(spark, data_dir, "product_reviews",
                "SELECT count(*) AS n FROM product_reviews WHERE ProductId = :product AND Score = :score",
                {"product": product, "score": score})


def distinct_product_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null ``UserId``, by SQL over the registered table."""
    return _sql(spark, data_dir, "product_reviews",
                "SELECT count(DISTINCT UserId) AS n FROM product_reviews", {})


def most_active_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user who wrote the most records, with that number."""
    return ops.most_active_reviewer(product_records(spark, data_dir))


def top_rated_products(spark: SparkSession, data_dir: str, more_than: int = 10, k: int = 10
                       ) -> DataFrame:
    """The ``k`` products with the best mean score among those with over ``more_than`` records."""
    return ops.top_rated_products(product_records(spark, data_dir), more_than, k)


def most_helpful_reviews(spark: SparkSession, data_dir: str, more_than: int = 10, k: int = 10
                         ) -> DataFrame:
    """The ``k`` records with the best helpfulness among those with over ``more_than`` votes."""
    return ops.most_helpful_reviews(product_records(spark, data_dir), more_than, k)


def helpfulness_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's helpfulness: helpful votes over all votes."""
    return ops.helpfulness_ratio(product_records(spark, data_dir))


def merge_cross_posted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that one user posted under several products, merged so that each opinion counts once."""
    return ops.merge_cross_posted(product_records(spark, data_dir))


def review_helpfulness_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean helpfulness, voted and total record counts and mean score per product."""
    return ops.helpfulness_by_product(product_records(spark, data_dir))


def products_reviewed_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product, the ``k`` other products that most of its reviewers have also reviewed."""
    return ops.reviewed_together(product_records(spark, data_dir), k)
