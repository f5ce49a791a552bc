"""Recommendations from ratings: what would a user rate highest among the items not rated yet?

A rating is predicted as the mean of all ratings, plus how far the item and the user tend to
lie from it, plus the product of a short vector of the user and one of the item, which
matrix factorisation learns from what the first three leave over.  Few ratings pull an
item's or a user's part towards zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.common import written

# Items whose scores are worked out at a time, for this many users.
ITEMS, USERS = 4096, 512


@dataclass(frozen=True)
class Ratings:
    """A fitted model: one row for each rated ``item`` and each ``user``.

    Both tables have the columns ``number``, ``offset`` (from the mean) and ``factors``.
    """

    mean: float
    items: DataFrame
    users: DataFrame

    def save(self, path: str) -> None:
        self.items.write.parquet(f"{path}/items")
        self.users.write.parquet(f"{path}/users")
        self.items.sparkSession.createDataFrame([(self.mean,)], "mean double").write.parquet(f"{path}/mean")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Ratings:
        mean = spark.read.parquet(f"{path}/mean").first().mean
        return Ratings(mean, spark.read.parquet(f"{path}/items"), spark.read.parquet(f"{path}/users"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of ``user`` and ``item`` with ``predicted``, from 1 to 5; unknown ones count as average."""
        known = (pairs.join(self.users.selectExpr("user", "offset as u", "factors as p"), "user", "left")
                 .join(self.items.selectExpr("item", "offset as i", "factors as q"), "item", "left"))
        taste = F.aggregate(F.zip_with("p", "q", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        whole = sum((F.coalesce(x, F.lit(0.0)) for x in (F.col("u"), F.col("i"), taste)), F.lit(self.mean))
        return (known.withColumn("predicted", F.least(F.greatest(whole, F.lit(1.0)), F.lit(5.0)))
                .drop("u", "i", "p", "q"))


def numbered(keys: DataFrame) -> DataFrame:
    """``keys`` with a ``number`` from 0 without gaps, as matrix factorisation needs small numbers."""
    rows = written(keys.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", 33)
    starts, start = [], 0
    for r in sorted(rows.groupBy(part.alias("part")).count().collect()):
        starts.append((r.part, start))
        start += r["count"]
    # One row for each partition.
    first = F.broadcast(rows.sparkSession.createDataFrame(starts, "_part bigint, _start bigint"))
    return (rows.join(first, part == F.col("_part"))
            .withColumn("number", (F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).cast("int"))
            .drop("_id", "_part", "_start"))


def fit(ratings: DataFrame, held_out: Column | None = None, *, rank: int = 8, penalty: float = 0.3,
        iterations: int = 8, few: float = 8.0) -> Ratings:
    """Learn from ``ratings`` (user, item, stars), one for each pair, outside ``held_out``.

    ``few`` ratings of average stars are added to those of each item and user.  Items and
    users of held-out ratings alone count as average.
    """
    learned = F.lit(True) if held_out is None else ~held_out
    ratings = written(ratings.select("user", "item", F.when(learned, F.col("stars")).alias("left")), "ratings")
    mean = ratings.agg(F.avg("left")).first()[0] or 0.0

    def offsets(table: DataFrame, key: str) -> DataFrame:
        offset = F.coalesce(F.sum("left"), F.lit(0.0)) / (F.count("left") + few)
        return numbered(table.groupBy(key).agg(offset.alias("offset")))

    ratings = ratings.withColumn("left", F.col("left") - mean)
    items = written(offsets(ratings, "item"), "items")
    ratings = (ratings.join(items.select("item", F.col("number").alias("item_number"), "offset"), "item")
               .withColumn("left", F.col("left") - F.col("offset")).drop("offset"))
    users = written(offsets(ratings, "user"), "users")
    known = users.select("user", F.col("number").alias("user_number"), "offset")
    rest = (F.col("left") - F.col("offset")).cast("float")
    ratings = written(ratings.where("left is not null").join(known, "user")
                      .select("user_number", "item_number", rest.alias("left")), "ratings")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), rank)
    if ratings.isEmpty():
        return Ratings(mean, items.withColumn("factors", zeros), users.withColumn("factors", zeros))
    model = ALS(userCol="user_number", itemCol="item_number", ratingCol="left", rank=rank, regParam=penalty,
                maxIter=iterations, seed=0).fit(ratings)

    def whole(table: DataFrame, factors: DataFrame, name: str) -> DataFrame:
        found = table.join(factors.toDF("number", "factors"), "number", "left")
        return written(found.withColumn("factors", F.coalesce("factors", zeros)), name)

    return Ratings(mean, whole(items, model.itemFactors, "item-factors"),
                   whole(users, model.userFactors, "user-factors"))


def recommend(model: Ratings, rated: DataFrame, k: int = 10, block_items: int = 100_000) -> DataFrame:
    """``(user, rank, item, predicted)``: each user's ``k`` best items outside ``rated`` (user, item).

    No pairs of users and items are formed.  An item's offset plus the length of its factors
    times the longest factors of any user bounds what it can add to a prediction.  Items are
    looked at in falling order of that bound, in blocks that are sent to all tasks, and a
    user is done when the next bound can't beat their ``k`` best.  Later blocks only see the
    users who are left.  The result is exact.  A user's row holds the numbers of all items
    that the user rated.
    """
    spark = model.items.sparkSession
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x))
    longest = model.users.agg(F.max(length)).first()[0] or 0.0
    items = written(model.items.withColumn("bound", F.col("offset") + length * (longest + 1e-6)), "bounds")
    seen = (rated.join(items.select("item", "number"), "item")
            .groupBy("user").agg(F.collect_set("number").alias("seen")))
    waiting = (seen.join(model.users.select("user", "offset", "factors"), "user", "left")
               .select("user", F.coalesce("offset", F.lit(0.0)).alias("offset"), "factors", "seen",
                       F.lit(None).cast("array<int>").alias("best"), F.lit(None).cast("array<double>").alias("scores")))
    blocks = -(-items.count() // block_items)
    edges = items.approxQuantile("bound", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    edges = [float("-inf"), *sorted(set(edges)), float("inf")]
    done = []
    for low, high in zip(edges[-2::-1], edges[:0:-1]):
        block = items.where((F.col("bound") >= low) & (F.col("bound") < high)).orderBy(F.desc("bound")).toArrow()
        shared = spark.sparkContext.broadcast(tuple(
            np.array(block[c].to_pylist(), int if c == "number" else float)
            for c in ("number", "offset", "factors", "bound")))
        found = written(waiting.mapInArrow(_search(shared, k), waiting.schema), "recommended")
        finished = (F.size("best") == k) & (F.element_at("scores", -1) >= low)
        done.append(found.where(finished))
        waiting = found.where(~F.coalesce(finished, F.lit(False)))
        if waiting.isEmpty():
            break
    done.append(waiting)
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    stars = F.col("offset") + F.col("score") + model.mean
    return (result.select("user", "offset", F.posexplode(F.arrays_zip("best", "scores")).alias("at", "x"))
            .select("user", "offset", (F.col("at") + 1).alias("rank"), F.col("x.best").alias("number"),
                    F.col("x.scores").alias("score"))
            .join(items.select("number", "item"), "number")
            .select("user", "rank", "item", F.least(F.greatest(stars, F.lit(1.0)), F.lit(5.0)).alias("predicted")))


def _search(shared, k: int):
    """Task function: improve each user's best items with those of one block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, offsets, factors, bounds = shared.value
        order = np.argsort(numbers)
        ordered = numbers[order]

        def places(seen: list) -> np.ndarray:
            """Sorted places in the block of the items already rated."""
            at = np.minimum(np.searchsorted(ordered, seen), len(ordered) - 1)
            return np.sort(order[at[ordered[at] == seen]])

        for batch in batches:
            for start in range(0, len(batch), USERS):
                rows = batch.slice(start, USERS)
                unknown = [0.0] * factors.shape[-1]
                tastes = np.array([unknown if f is None else f for f in rows["factors"].to_pylist()])
                best = [np.array(b or [], int) for b in rows["best"].to_pylist()]
                scores = [np.array(s or [], float) for s in rows["scores"].to_pylist()]
                seen = [places(np.array(s, int)) for s in rows["seen"].to_pylist()]
                for first in range(0, len(numbers), ITEMS):
                    here = slice(first, first + ITEMS)
                    open_ = [u for u in range(len(rows)) if len(best[u]) < k or scores[u][-1] < bounds[first]]
                    if not open_:
                        break
                    values = tastes[open_] @ factors[here].T + offsets[here]
                    for u, value in zip(open_, values):
                        low, high = np.searchsorted(seen[u], (first, first + ITEMS))
                        value[seen[u][low:high] - first] = -np.inf
                        top = np.argpartition(-value, min(k, len(value)) - 1)[:k]
                        top = top[value[top] > -np.inf]
                        merged = np.concatenate((scores[u], value[top]))
                        leading = np.argsort(-merged, kind="stable")[:k]
                        best[u] = np.concatenate((best[u], numbers[first + top]))[leading]
                        scores[u] = merged[leading]
                columns = {name: rows[name] for name in rows.schema.names}
                columns["best"] = pa.array(best, pa.list_(pa.int32()))
                columns["scores"] = pa.array(scores, pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run
