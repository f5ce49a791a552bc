import math

import numpy as np
import pytest

from agora.ml import cluster as km
from agora.operators import business as ops
from agora.plans import business as jobs
from result_rows import assert_same, duckdb_rows, rows_of

BIZ = ("business_id string, city string, state string, attributes string, hours string, "
       "stars double, latitude double, longitude double")


def test_price_and_closing_golden(spark):
    rows = [("a", "X", "S", '{"RestaurantsPriceRange2": "1"}', '{"Monday": "9:0-17:0"}', 1.0, 0.0, 0.0),
            ("b", " X ", "S", '{"RestaurantsPriceRange2": "2", "WiFi": "no"}',
             '{"Monday": "9:0-21:30", "Tuesday": "9:0-22:0"}', 1.0, 0.0, 0.0),
            ("c", "X", "S", '{"RestaurantsPriceRange2": 2}',
             '{"Monday": "18:0-2:0", "Friday": "0:0-0:0", "Sunday": "9:0-", "Sat": "25:0-1:0"}',
             1.0, 0.0, 0.0),
            ("d", "X", "S", '{"RestaurantsPriceRange2": "None"}', None, 1.0, 0.0, 0.0),
            ("e", "x", "S", '{"RestaurantsPriceRange2": "4"}', "{}", 1.0, 0.0, 0.0),
            ("f", "", "S", '{"RestaurantsPriceRange2": "4"}', "{}", 1.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, BIZ)
    prices = {(r.city, r.state): r.avg_price for r in ops.city_avg_price(df).collect()}
    assert prices == {("X", "S"): 1.67, ("x", "S"): 4.0}
    hours = ops.business_hours(df)
    assert sorted((r.business_id, r.day, r.open_min, r.close_min) for r in hours.collect()) == [
        ("a", "Monday", 540, 1020), ("b", "Monday", 540, 1290), ("b", "Tuesday", 540, 1320),
        ("c", "Monday", 1080, 120)]
    closing = ops.city_median_closing(hours).collect()
    assert [(r.city, r.closing_time) for r in closing] == [("X", "17:00")]


@pytest.mark.parametrize("name,tables", [
    ("city_avg_price", ["businesses"]), ("business_hours", ["businesses"]),
    ("city_median_closing", ["businesses"]), ("filter_businesses", ["businesses"]),
    ("top_checkin_state", ["checkins", "businesses"]), ("assign_clusters", ["businesses"]),
    ("city_price_report", ["businesses"])])
def test_business_jobs_match_sql(spark, sf001, name, tables):
    got = getattr(jobs, name)(spark, sf001)
    assert_same(rows_of(got), duckdb_rows(getattr(jobs, name.upper() + "_SQL"), sf001, tables))


def test_city_price_report_refuses_overwrite(spark, sf001, tmp_out):
    jobs.city_price_report(spark, sf001, out_dir=tmp_out)
    with pytest.raises(Exception):
        jobs.city_price_report(spark, sf001, out_dir=tmp_out)


def test_median_closing_approx_is_near_lower_median(spark, sf001):
    approx = {(r.city, r.state): r.closing_min for r in jobs.city_median_closing_approx(spark, sf001).collect()}
    hours = duckdb_rows(f"SELECT trim(city), trim(state), close_min FROM ({jobs.BUSINESS_HOURS_SQL}) "
                        "WHERE trim(city) <> '' AND trim(state) <> ''", sf001, ["businesses"])
    groups = {}
    for c, s, m in hours:
        groups.setdefault((c, s), []).append(m)
    assert approx.keys() == groups.keys()
    for key, vals in groups.items():
        vals.sort()
        target = (len(vals) + 1) // 2
        ranks = [i + 1 for i, v in enumerate(vals) if v == approx[key]]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(vals))


def test_cost_curve_golden(spark):
    pts = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 2.0), ("c", 10.0, 0.0), ("d", 10.0, 2.0)],
                                "business_id string, latitude double, longitude double")
    curve = {r.k: r.wssse for r in km.cost_curve(pts, ks=range(1, 4)).collect()}
    assert math.isclose(curve[1], 104.0) and math.isclose(curve[2], 4.0, abs_tol=1e-9)


def test_cluster_businesses_rules(spark, sf001, tmp_out):
    got = jobs.cluster_businesses(spark, sf001, out_dir=tmp_out).collect()
    centres = {}
    for r in got:
        centres[r.cluster] = (r.center_lat, r.center_lon)
    assert sorted(centres) == [0, 1, 2, 3]
    for c, (a, b) in centres.items():
        pts = [r for r in got if r.cluster == c]
        assert abs(sum(p.latitude for p in pts) / len(pts) - a) < 1e-6
        assert abs(sum(p.longitude for p in pts) / len(pts) - b) < 1e-6
    for r in got:
        d = {c: (r.latitude - a) ** 2 + (r.longitude - b) ** 2 for c, (a, b) in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-12
    assert len(got) == len(duckdb_rows(jobs.AREA_POINTS_SQL, sf001, ["businesses"]))


def test_cost_curve_job(spark, sf001):
    rows = jobs.cluster_cost_curve(spark, sf001).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, 11))
    assert sum(r.is_elbow for r in rows) == 1
    assert all(rows[i].wssse >= rows[i + 1].wssse - 1e-9 for i in range(9))


def test_open_businesses_match_sql(spark, sf001):
    got = jobs.open_businesses_over_week(spark, sf001)
    assert_same(rows_of(got), duckdb_rows(jobs.OPEN_BUSINESSES_OVER_WEEK_SQL, sf001, ["businesses"]))


def test_open_over_midnight_and_week_end(spark):
    rows = [("a", "X", "IL", "Sunday", 22 * 60, 2 * 60), ("a", "X", "IL", "Monday", 60, 180), ("b", "X ", "IL", "Monday", 120, 120),
            ("c", "Y", "IL", "Tuesday", 0, 1439), ("c", "Y", "IL", "Noday", 0, 5), ("d", None, "IL", "Monday", 1, 2)]
    hours = spark.createDataFrame(rows, "business_id string, city string, state string, day string, open_min int, close_min int")
    got = sorted(tuple(r) for r in ops.open_over_week(hours).collect())
    assert got == [("X", "IL", 0, 120, 1), ("X", "IL", 120, 180, 2), ("X", "IL", 180, 1560, 1), ("X", "IL", 1560, 9960, 0),
                   ("X", "IL", 9960, 10080, 1), ("Y", "IL", 0, 1440, 0), ("Y", "IL", 1440, 2879, 1), ("Y", "IL", 2879, 10080, 0)]


def _plain_cost(points, k, restarts=60):
    """The best of many k-means runs from random points."""
    random, best = np.random.default_rng(9), np.inf
    for _ in range(restarts):
        centres = points[random.choice(len(points), k, replace=False)]
        for _ in range(60):
            distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            best = min(best, distances.min(axis=1).sum())
            centres = np.array([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(k)])
    return best


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_costs_are_close_to_the_best_of_many_runs(spark, data_root, size):
    folder = f"{data_root}/{size}"
    points = np.array([(r.latitude, r.longitude) for r in ops.area_points(jobs._businesses(spark, folder)).collect()])
    found = {r.k: r.wssse for r in jobs.cluster_cost_curve(spark, folder).collect()}
    assert len(found) == 10
    for k, cost in found.items():
        assert cost <= 1.05 * _plain_cost(points, k) + 1e-12


def test_removing_copies_is_not_merged_into_one_task(spark):
    rows = [(str(k % 900), "Urbana", "IL", None, None, 1.0, k % 900 / 7, 1.0) for k in range(1800)]
    places = spark.createDataFrame(rows, BIZ)
    points, n = km.sized_for_fitting(ops.area_points(places), 300)
    sizes = [len(part) for part in points.rdd.glom().collect()]
    assert n == sum(sizes) == 900 and len(sizes) == 3
    alone, _ = km.sized_for_fitting(ops.area_points(places))
    plan = alone._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("RepartitionByExpression") and alone.rdd.getNumPartitions() == 1


def test_costs_of_few_and_repeated_points(spark):
    schema = "business_id string, latitude double, longitude double"
    same = spark.createDataFrame([(str(k), 1.0, float(k % 2)) for k in range(9)], schema)
    assert [round(r.wssse, 9) for r in km.cost_curve(same, range(1, 4)).orderBy("k").collect()] == [round(20 / 9, 9), 0, 0]
    assert {r.wssse for r in km.cost_curve(same.where("false")).collect()} == {0.0}
