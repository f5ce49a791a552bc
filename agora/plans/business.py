"""Jobs over businesses and check-ins: prices, hours, closing times, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.ml import cluster as km
from agora.operators import business as ops
from agora.operators.nearest import nearest
from agora.plans._io import materialize, output_dir
from agora.sources.sinks import read_report, write_report
from agora.sources.tables import read_table

# SQL statements (DuckDB dialect) of what the jobs compute, used by the tests.
_PRICE = r"""regexp_extract(attributes, '"RestaurantsPriceRange2"\s*:\s*"?([^",}]*)"?\s*[,}]', 1)"""

CITY_AVG_PRICE_SQL = rf"""
SELECT trim(city) AS city, trim(state) AS state,
       floor(avg(CAST({_PRICE} AS INTEGER)) * 100 + 0.5 + 1e-9) / 100 AS avg_price
FROM businesses
WHERE {_PRICE} IN ('1', '2', '3', '4') AND trim(city) <> '' AND trim(state) <> ''
GROUP BY 1, 2
"""

CITY_PRICE_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, city, state) AS INTEGER) AS pos,
       city || ', ' || state || ': ' || printf('%.2f', avg_price) AS line
FROM ({CITY_AVG_PRICE_SQL})
"""

BUSINESS_HOURS_SQL = r"""
WITH e AS (
  SELECT business_id, city, state,
         unnest(regexp_extract_all(hours, '"([^"]*)"\s*:\s*"([^"]*)"', 1)) AS day,
         unnest(regexp_extract_all(hours, '"([^"]*)"\s*:\s*"([^"]*)"', 2)) AS span
  FROM businesses WHERE hours IS NOT NULL),
p AS (SELECT business_id, city, state, day,
             TRY_CAST(regexp_extract(span, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 1) AS INTEGER) AS h1,
             TRY_CAST(regexp_extract(span, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) AS m1,
             TRY_CAST(regexp_extract(span, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 3) AS INTEGER) AS h2,
             TRY_CAST(regexp_extract(span, '^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 4) AS INTEGER) AS m2
      FROM e)
SELECT business_id, city, state, day, h1 * 60 + m1 AS open_min, h2 * 60 + m2 AS close_min
FROM p
WHERE h1 IS NOT NULL AND h1 <= 23 AND m1 <= 59 AND h2 <= 23 AND m2 <= 59
  AND NOT (h1 = 0 AND m1 = 0 AND h2 = 0 AND m2 = 0)
"""

CITY_MEDIAN_CLOSING_SQL = f"""
WITH h AS (SELECT trim(city) AS city, trim(state) AS state, close_min FROM ({BUSINESS_HOURS_SQL})
           WHERE trim(city) <> '' AND trim(state) <> ''),
o AS (SELECT city, state, close_min,
             row_number() OVER (PARTITION BY city, state ORDER BY close_min) AS rn,
             count(*) OVER (PARTITION BY city, state) AS n FROM h)
SELECT city, state, printf('%02d:%02d', close_min // 60, close_min % 60) AS closing_time
FROM o WHERE rn = (n + 1) // 2
"""

FILTER_BUSINESSES_SQL = """
SELECT * FROM businesses WHERE stars = 5.0 AND city = 'Champaign' AND state = 'IL'
"""

TOP_CHECKIN_STATE_SQL = """
SELECT b.state, sum(c.n)::BIGINT AS checkins
FROM checkins c JOIN businesses b USING (business_id)
WHERE b.state IS NOT NULL AND b.state <> ''
GROUP BY b.state ORDER BY checkins DESC, state LIMIT 1
"""

AREA_POINTS_SQL = """
SELECT DISTINCT business_id, latitude, longitude FROM businesses
WHERE lower(trim(city)) IN ('champaign', 'urbana', 'savoy') AND upper(trim(state)) = 'IL'
  AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

# Cluster centres of the Champaign-Urbana area used by assign_clusters, in order 0..3.
AREA_CENTRES = [(40.1164, -88.2434), (40.1020, -88.2272), (40.1106, -88.2073), (40.0550, -88.2517)]

ASSIGN_CLUSTERS_SQL = f"""
WITH p AS ({AREA_POINTS_SQL}),
d AS (SELECT business_id, latitude, longitude,
             list_value({", ".join(f"(latitude - {a})**2 + (longitude - ({b}))**2" for a, b in AREA_CENTRES)}) AS d2
      FROM p)
SELECT business_id, latitude, longitude,
       CAST(list_position(d2, list_min(d2)) - 1 AS INTEGER) AS cluster, sqrt(list_min(d2)) AS distance
FROM d
"""


def _businesses(spark, data_dir):
    return read_table(spark, data_dir, "businesses")


def _line(df: DataFrame, value: str, fmt: str) -> DataFrame:
    return df.withColumn("line", F.format_string(f"%s, %s: {fmt}", "city", "state", value))

OPEN_BUSINESSES_OVER_WEEK_SQL = f"""
WITH h AS (SELECT business_id, city, state, open_min, close_min,
                  list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day) - 1 AS d
           FROM ({BUSINESS_HOURS_SQL}) JOIN (SELECT business_id FROM businesses WHERE is_open) USING (business_id)),
m AS (SELECT DISTINCT trim(city) AS city, trim(state) AS state, business_id, unnest(range(d * 1440 + open_min,
             d * 1440 + close_min + CASE WHEN close_min <= open_min THEN 1440 ELSE 0 END)) % 10080 AS minute
      FROM h WHERE d IS NOT NULL AND trim(city) <> '' AND trim(state) <> ''),
c AS (SELECT p.city, p.state, w.minute, count(m.business_id)::BIGINT AS open
      FROM (SELECT DISTINCT city, state FROM m) p CROSS JOIN (SELECT unnest(range(10080)) AS minute) w
      LEFT JOIN m ON m.city = p.city AND m.state = p.state AND m.minute = w.minute GROUP BY ALL),
s AS (SELECT *, minute - row_number() OVER (PARTITION BY city, state, open ORDER BY minute) AS stretch FROM c)
SELECT city, state, min(minute)::INTEGER AS from_minute, max(minute)::INTEGER + 1 AS to_minute, open
FROM s GROUP BY city, state, open, stretch
"""


def city_avg_price(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cities ranked by mean price range; ``CITY, STATE: PRICE`` report in ``<out>/report``."""
    out = output_dir(spark, out_dir, "city_avg_price")
    result = materialize(spark, ops.city_avg_price(_businesses(spark, data_dir)), f"{out}/result")
    write_report(_line(result, "avg_price", "%.2f"), f"{out}/report", "line", ops.city_price_order())
    return result.orderBy(*ops.city_price_order())


def city_price_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The city price ranking as one ordered text file, read back as ``(pos, line)``.

    The report folder (``<out>/report``) must not exist: an existing report is
    never overwritten.
    """
    out = output_dir(spark, out_dir, "city_price_report")
    ranked = _line(ops.city_avg_price(_businesses(spark, data_dir)), "avg_price", "%.2f")
    write_report(ranked, f"{out}/report", "line", ops.city_price_order())
    return read_report(spark, f"{out}/report")


def business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business and day with valid opening and closing minutes."""
    return ops.business_hours(_businesses(spark, data_dir))


def city_median_closing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cities ranked by lower-median closing time; ``CITY, STATE: HH:MM`` report."""
    out = output_dir(spark, out_dir, "city_median_closing")
    result = materialize(spark, ops.city_median_closing(ops.business_hours(_businesses(spark, data_dir))),
                         f"{out}/result")
    write_report(_line(result, "closing_time", "%s"), f"{out}/report", "line",
                 ops.city_closing_order())
    return result.orderBy(*ops.city_closing_order())


def city_median_closing_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median closing minute per city, for very large hours data."""
    return ops.city_median_closing_approx(ops.business_hours(_businesses(spark, data_dir)))


def filter_businesses(spark: SparkSession, data_dir: str, stars: float = 5.0,
                      city: str = "Champaign", state: str = "IL") -> DataFrame:
    """Businesses with the given stored stars, city and state."""
    return ops.filter_businesses(_businesses(spark, data_dir), stars, city, state)


def top_checkin_state(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The state whose businesses have the most check-ins."""
    return ops.top_checkin_state(read_table(spark, data_dir, "checkins"),
                                 _businesses(spark, data_dir), k)


def cluster_businesses(spark: SparkSession, data_dir: str, k: int = 4,
                       out_dir: str | None = None) -> DataFrame:
    """K-means clusters of business locations in the Champaign-Urbana area.

    Saves the fitted model to ``<out>/model`` and the per-business assignment
    table (the data behind a scatter plot) to ``<out>/assignments``.
    """
    out = output_dir(spark, out_dir, "cluster_businesses")
    points, _ = km.sized_for_fitting(ops.area_points(_businesses(spark, data_dir)))
    points = points.persist()
    try:
        model = km.fit_kmeans(points, k, seeds=(0, 1, 2))
        model.save(f"{out}/model")
        return materialize(spark, km.cluster_points(points, model), f"{out}/assignments")
    finally:
        points.unpersist()


def cluster_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared error for k = 1..10 and the elbow k."""
    return km.cost_curve(ops.area_points(_businesses(spark, data_dir)))


def assign_clusters(spark: SparkSession, data_dir: str, centres=None) -> DataFrame:
    """Assign each area business to the nearest of the given centres."""
    return km.nearest_centre(ops.area_points(_businesses(spark, data_dir)), centres or AREA_CENTRES)


def nearest_businesses(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For each business, the ``k`` other businesses nearest to it; written to ``<out>/nearest``."""
    out = output_dir(spark, out_dir, "nearest_businesses")
    places = read_table(spark, data_dir, "businesses").select("business_id", "latitude", "longitude")
    return materialize(spark, nearest(places, "business_id", k), f"{out}/nearest")


def open_businesses_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many businesses of each city are open at any minute of the week."""
    return ops.open_over_week(ops.business_hours(read_table(spark, data_dir, "businesses").where("is_open")))
