import numpy as np
import pytest

from agora.ml import recommend as rec
from agora.plans import models as jobs


@pytest.fixture(scope="module")
def ratings(spark):
    random = np.random.default_rng(0)
    tastes, kinds, good = random.normal(size=(60, 2)), random.normal(size=(90, 2)), random.normal(0, 0.5, 90)
    rows = [(f"u{u}", f"i{i}", float(np.clip(3 + good[i] + tastes[u] @ kinds[i] / 2, 1, 5)))
            for u in range(60) for i in range(90) if random.random() < (0.95 if u == 0 else 0.25)]
    return spark.createDataFrame(rows, "user string, item string, stars double")


@pytest.mark.parametrize("block_items", [1000, 11])
def test_recommendations_equal_the_best_of_all_pairs(spark, ratings, block_items, tmp_path):
    rec.fit(ratings, few=2.0).save(str(tmp_path / "model"))
    model = rec.Ratings.load(spark, str(tmp_path / "model"))
    items = {r.item: (r.offset, np.array(r.factors)) for r in model.items.collect()}
    users = {r.user: (r.offset, np.array(r.factors)) for r in model.users.collect()}
    rated = {(r.user, r.item) for r in ratings.collect()}
    got = {}
    for r in rec.recommend(model, ratings.select("user", "item"), 10, block_items).orderBy("user", "rank").collect():
        got.setdefault(r.user, []).append((r.rank, r.item, r.predicted))
    for user, (offset, taste) in users.items():
        scores = sorted(((offset + o + taste @ f + model.mean, i) for i, (o, f) in items.items()
                         if (user, i) not in rated), reverse=True)[:10]
        assert [rank for rank, *_ in got[user]] == list(range(1, len(scores) + 1))
        assert not rated & {(user, i) for _, i, _ in got[user]}
        assert np.allclose([p for *_, p in got[user]], [np.clip(s, 1, 5) for s, _ in scores], atol=1e-5)


def test_predictions_beat_the_mean_on_held_out_ratings(spark, ratings):
    import pyspark.sql.functions as F
    held_out = F.crc32(F.concat("user", "item")) % 5 == 0
    model = rec.fit(ratings, held_out, few=2.0, penalty=0.1)
    errors = [(r.stars - r.predicted, r.stars - model.mean) for r in model.predict(ratings.where(held_out)).collect()]
    ours, mean = np.sqrt((np.array(errors) ** 2).mean(axis=0))
    assert ours < 0.7 * mean
    assert rec.recommend(rec.fit(ratings.where("false")), ratings.where("false").select("user", "item")).count() == 0


def test_recommended_businesses(spark, sf001, tmp_out):
    got = jobs.recommend_businesses(spark, sf001, out_dir=tmp_out)
    error = spark.read.parquet(f"{tmp_out}/error").first()
    assert error.ratings > 50 and error.rmse < error.rmse_of_mean
    ratings = spark.read.parquet(f"{tmp_out}/ratings")
    assert got.groupBy("user_id").count().where("count = 10").count() == ratings.select("user").distinct().count()
    mean = {r.item: r.stars for r in ratings.groupBy("item").agg({"stars": "avg"}).toDF("item", "stars").collect()}
    rated = {(r.user, r.item) for r in ratings.collect()}
    others = [mean[i] for u in {u for u, _ in rated} for i in mean if (u, i) not in rated]
    assert np.mean([mean[r.business_id] for r in got.collect()]) > np.mean(others)
