import math
import random

import pytest

from agora.operators import nearest as ops
from agora.plans import business as jobs


def plain(rows, k):
    valid = [r for r in rows if r[1] is not None and r[2] is not None and -90 <= r[1] <= 90 and -180 <= r[2] <= 180]

    def distance(a, b):
        (la, oa), (lb, ob) = ((math.radians(x) for x in r[1:]) for r in (a, b))
        square = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(square)))

    return {r[0]: sorted((round(distance(r, o), 9), o[0]) for o in valid if o[0] != r[0])[:k] for r in valid}


def check(found, rows, k):
    got = {}
    for r in found.orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.rank, round(r.distance_km, 9), r.nearby_id))
    expected = plain(rows, k)
    assert got.keys() == {i for i, best in expected.items() if best}
    for i, best in got.items():
        assert [rank for rank, *_ in best] == list(range(1, len(expected[i]) + 1))
        assert [x[1:] for x in best] == expected[i]


@pytest.mark.parametrize("leaf_places", [15, 2000])
def test_nearest_equal_brute_force(spark, leaf_places):
    random.seed(1)
    rows = [(f"c{n:03}", 40 + random.random() / 50, -88 + random.random() / 50) for n in range(120)]
    rows += [(f"w{n:03}", random.uniform(-90, 90), random.uniform(-180, 180)) for n in range(60)]
    rows += [(f"s{n:03}", 40.01, -87.99) for n in range(40)]
    rows += [("e1", 10.0, 180.0), ("e2", 10.0, -180.0), ("e3", 10.0, 179.9999999), ("p1", 90.0, 5.0), ("p2", 90.0, -70.0),
             ("x1", float("nan"), 0.0), ("x2", None, 1.0), ("x3", 91.0, 0.0), ("x4", 0.0, float("inf"))]
    found = ops.nearest(spark.createDataFrame(rows, "id string, latitude double, longitude double"), "id", 5, leaf_places)
    check(found, rows, 5)


def test_nearest_of_few_and_none(spark):
    rows = [("a", 1.0, 1.0), ("b", 1.0, 1.0), ("c", -1.0, 1.0)]
    table = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    check(ops.nearest(table, "id"), rows, 10)
    assert ops.nearest(table.where("false"), "id").count() == 0 and ops.nearest(table.limit(1), "id").count() == 0


def test_nearest_businesses(spark, sf001):
    rows = [(r.business_id, r.latitude, r.longitude) for r in spark.read.parquet(f"{sf001}/businesses.parquet").collect()]
    check(jobs.nearest_businesses(spark, sf001).withColumnRenamed("business_id", "id"), rows, 10)
