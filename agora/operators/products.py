"""Jobs over typed food-review records.

Records come from :func:`agora.sources.product_reviews.parse_product_reviews`;
repeated lines are repeated records and count each time.  Rankings end in a
top-k (TakeOrderedAndProject), so no job sorts all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.common import top_k, written


def helpfulness(numerator: Column | str = "HelpfulnessNumerator",
                denominator: Column | str = "HelpfulnessDenominator") -> Column:
    """Helpful votes over all votes as a double; null when a count is null or no votes."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def helpfulness_ratio(records: DataFrame) -> DataFrame:
    """``(Id, HelpfulnessNumerator, HelpfulnessDenominator, helpfulness)`` per record."""
    return records.select("Id", "HelpfulnessNumerator", "HelpfulnessDenominator",
                          helpfulness().alias("helpfulness"))


def most_active_reviewer(records: DataFrame) -> DataFrame:
    """``(UserId, n)``: the author of the most records, ties to the smallest id."""
    counts = (records.filter(F.col("UserId").isNotNull())
              .groupBy("UserId").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, 1, [F.col("n").desc(), F.col("UserId").asc()]).select("UserId", "n")


def top_rated_products(records: DataFrame, more_than: int = 10, k: int = 10) -> DataFrame:
    """``(rank, ProductId, avg_score, n)``: best mean score among products with over ``more_than`` records."""
    per_product = (records.filter(F.col("ProductId").isNotNull() & F.col("Score").isNotNull())
                   .groupBy("ProductId")
                   .agg(F.count(F.lit(1)).alias("n"), F.avg("Score").alias("avg_score"))
                   .filter(F.col("n") > more_than))
    order = [F.col("avg_score").desc(), F.col("n").desc(), F.col("ProductId").asc()]
    return top_k(per_product, k, order).select("rank", "ProductId", "avg_score", "n")


def most_helpful_reviews(records: DataFrame, more_than: int = 10, k: int = 10) -> DataFrame:
    """``(rank, Id, helpfulness, votes)``: best ratio among records with over ``more_than`` votes."""
    voted = (records.filter(F.col("HelpfulnessNumerator").isNotNull()
                            & (F.col("HelpfulnessDenominator") > more_than))
             .select("Id", helpfulness().alias("helpfulness"),
                     F.col("HelpfulnessDenominator").alias("votes")))
    order = [F.col("helpfulness").desc(), F.col("votes").desc(), F.col("Id").asc()]
    return top_k(voted, k, order).select("rank", "Id", "helpfulness", "votes")


def merge_cross_posted(records: DataFrame) -> DataFrame:
    """One row per opinion: records equal in author, time, score, summary and text.

    Adds the smallest ``Id``, the products it was posted under (``ProductIds``, ascending)
    and the number of ``records`` merged.  Nulls equal each other.
    """
    opinion = ["UserId", "Time", "Score", "Summary", "Text"]
    return (records.groupBy(*opinion)
            .agg(F.min("Id").alias("Id"), F.array_sort(F.collect_set("ProductId")).alias("ProductIds"),
                 F.count(F.lit(1)).alias("records"))
            .select("Id", *opinion, "ProductIds", "records"))


def helpfulness_by_product(records: DataFrame) -> DataFrame:
    """``(ProductId, n, voted, avg_helpfulness, avg_score)`` per product."""
    return (records.filter(F.col("ProductId").isNotNull())
            .withColumn("h", helpfulness())
            .groupBy("ProductId")
            .agg(F.count(F.lit(1)).alias("n"), F.count("h").alias("voted"),
                 F.avg("h").alias("avg_helpfulness"), F.avg("Score").alias("avg_score")))


def reviewed_together(records: DataFrame, k: int = 10, most_products: int = 1000) -> DataFrame:
    """``(ProductId, rank, other_product, reviewers)``: the ``k`` products most often reviewed by the same users.

    A user counts once for a pair of products; ties go to the smaller id.  Users of up to
    ``most_products`` products are paired with themselves, which makes a bounded number of
    rows for each.  Users of more would make too many, so they are counted by sets:
    products that the same busy users have reviewed are alike to all of these users, and of
    each set only its first ``k + 1`` products can be among another product's best unless
    a less busy user links them, too.  The result is exact.
    """
    reviews = written(records.where("UserId is not null and ProductId is not null")
                      .select("UserId", F.col("ProductId").alias("a")).distinct(), "product-reviewers")
    busy = reviews.groupBy("UserId").count().where(F.col("count") > most_products).select("UserId")
    others = reviews.join(busy, "UserId", "left_anti")
    pairs = (others.join(others.withColumnRenamed("a", "b"), "UserId").where("a < b")
             .groupBy("a", "b").agg(F.count("*").alias("n")))
    pairs = pairs.select(F.explode(F.array(F.struct("a", "b", "n"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), "n"))).alias("p")).select("p.*")

    sets = written(reviews.join(busy, "UserId").groupBy("a").agg(F.array_sort(F.collect_set("UserId")).alias("users")),
                   "product-sets")
    first = Window.partitionBy("users").orderBy("a")
    leading = sets.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1).drop("r")
    members = sets.select("users").distinct().withColumn("user", F.explode("users"))
    common = (members.join(members.withColumnRenamed("users", "their"), "user")
              .groupBy("users", "their").agg(F.count("*").alias("n")))
    best = Window.partitionBy("users").orderBy(F.desc("n"), "b")
    offered = (common.join(leading.toDF("b", "their"), "their")
               .withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).select("users", "b", "n"))
    by_sets = sets.join(offered, "users").where("a != b").select("a", "b", "n")

    none = F.array().cast("array<string>")
    shared = F.size(F.array_intersect(F.coalesce("users", none), F.coalesce("their", none)))
    linked = (pairs.join(sets, "a", "left").join(sets.toDF("b", "their"), "b", "left")
              .select("a", "b", (F.col("n") + shared).alias("n")))
    ranked = Window.partitionBy("a").orderBy(F.desc("n"), "b")
    return (linked.union(by_sets).groupBy("a", "b").agg(F.max("n").alias("n"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select(F.col("a").alias("ProductId"), "rank", F.col("b").alias("other_product"), F.col("n").alias("reviewers")))
