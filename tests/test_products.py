import random
from collections import Counter

import pytest

from agora.operators import products as ops
from agora.plans import products as jobs
from agora.sources.product_reviews import PRODUCT_REVIEW_HEADER, parse_product_reviews
from result_rows import assert_same, duckdb_rows, rows_of

# Made-up CSV lines for the test, including broken ones.
LINES = [
    PRODUCT_REVIEW_HEADER,
    '1,P1,U1,"Buyer, ""Al""",2,3,5,1000,"good, ""very"" good","Text, with <br /> html"',
    PRODUCT_REVIEW_HEADER,
    '2,P1,U2,,n/a,0,4,1001,ok,fine',
    ',P2,U3,Cy, 7 ,10,3,1002,,',
    '3,P2,U3,Cy,1,2,5,1003',
    '4,P2,U3,"unterminated,1,2,5,1003,x,y',
    '5,P3,U4,Dee,1,2,5.0,1004,a,b,c',
]


def test_parse_lines(spark):
    lines = spark.createDataFrame([("f.csv", x) for x in LINES], "file string, line string")
    records, quarantine = parse_product_reviews(lines)
    got = {r.ProductId + str(r.Id): r for r in records.collect()}
    assert set(got) == {"P11", "P12", "P2None"}
    assert got["P11"].ProfileName == 'Buyer, "Al"' and got["P11"].Summary == 'good, "very" good'
    assert got["P11"].Text == "Text, with <br /> html"
    assert got["P12"].ProfileName is None and got["P12"].HelpfulnessNumerator is None
    assert got["P2None"].HelpfulnessNumerator == 7 and got["P2None"].Text is None
    assert quarantine.count() == 3


@pytest.mark.parametrize("name", [
    "parse_product_reviews", "helpfulness_ratio", "review_text_by_id", "product_five_star_count",
    "distinct_product_reviewers", "most_active_reviewer", "top_rated_products",
    "most_helpful_reviews", "review_helpfulness_by_product",
    "products_reviewed_together"])
def test_product_jobs_match_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001)
    assert_same(rows_of(got), duckdb_rows(getattr(jobs, name.upper() + "_SQL"), sf001,
                                          ["product_review_lines"]))


def test_five_star_count_for_a_present_product(spark, sf001):
    top = jobs.most_active_reviewer(spark, sf001).collect()[0]
    rec = jobs.product_records(spark, sf001).filter(f"UserId = '{top.UserId}'").first()
    n = jobs.product_five_star_count(spark, sf001, rec.ProductId, 5).collect()[0].n
    exact = jobs.product_records(spark, sf001).filter(
        f"ProductId = '{rec.ProductId}' AND Score = 5").count()
    assert n == exact


@pytest.mark.parametrize("most_products", [0, 3, 12, 1000])
def test_reviewed_together_with_a_user_who_reviewed_everything(spark, most_products):
    random.seed(4)
    products = [f"p{n:02}" for n in range(40)]
    rows = [("all", p) for p in products] + [("half", p) for p in products[::2]] + [(None, "p01"), ("u1", None)]
    rows += [(f"u{random.randrange(25)}", random.choice(products)) for _ in range(120)]
    together = Counter((a, b) for user in {u for u, p in rows if u and p} for a in {p for u, p in rows if u == user and p}
                       for b in {p for u, p in rows if u == user and p} if a != b)
    expected = []
    for product in products:
        best = sorted((-n, b) for (a, b), n in together.items() if a == product)[:10]
        expected += [(product, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    records = spark.createDataFrame(rows, "UserId string, ProductId string")
    got = ops.reviewed_together(records, 10, most_products)
    assert sorted(map(tuple, got.collect())) == expected
    assert ops.reviewed_together(records.where("false")).count() == 0
