"""Jobs over business profiles: prices, opening hours, check-ins and filters.

Businesses are one row each and far fewer than reviews or check-ins; per-city
aggregates are hash aggregations with partial aggregation, and the lower median
uses ``percentile_disc``, whose buffer holds one counter per distinct value (at
most 1,440 minutes of a day) rather than every observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.numeric import round_half_up
from agora.functions.text import trim_whitespace
from agora.operators.common import top_k

# A "key": "value" member of a flat JSON object; quotes inside may be escaped.
JSON_MEMBER = r'"((?:[^"\\]|\\.)*)"\s*:\s*"((?:[^"\\]|\\.)*)"'
# An opening-hours entry H:M-H:M (one or two digits each).
HOURS_ENTRY = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"
# The price-range attribute; its value may be quoted.
PRICE_ATTRIBUTE = r'"RestaurantsPriceRange2"\s*:\s*"?([^",}]*)"?\s*[,}]'


def clean_place(df: DataFrame) -> DataFrame:
    """Trim ``city`` and ``state`` and keep rows where both are non-empty."""
    return (df.withColumn("city", trim_whitespace("city"))
            .withColumn("state", trim_whitespace("state"))
            .filter((F.col("city") != "") & (F.col("state") != "")))


def price_range(attributes: Column) -> Column:
    """The ``RestaurantsPriceRange2`` value 1-4 from raw attribute JSON, else null."""
    raw = F.regexp_extract(attributes, PRICE_ATTRIBUTE, 1)
    return F.when(raw.isin("1", "2", "3", "4"), raw.cast("int"))


def city_avg_price(businesses: DataFrame) -> DataFrame:
    """``(city, state, avg_price)``: mean price range per city, rounded half up to 2 decimals.

    Businesses without a price 1-4, city or state do not count; city and state
    are trimmed and compared exactly.  Sort with :func:`city_price_order`.
    """
    priced = clean_place(businesses.select("city", "state",
                                           price_range(F.col("attributes")).alias("price"))
                         .filter(F.col("price").isNotNull()))
    return priced.groupBy("city", "state").agg(round_half_up(F.avg("price"), 2).alias("avg_price"))


def city_price_order() -> list[Column]:
    """Report order of :func:`city_avg_price`: price descending, then city and state."""
    return [F.col("avg_price").desc(), F.col("city").asc(), F.col("state").asc()]


def business_hours(businesses: DataFrame) -> DataFrame:
    """``(business_id, city, state, day, open_min, close_min)``: one row per valid entry.

    ``hours`` is raw JSON text from day name to ``H:M-H:M``.  Entries outside
    0-23 hours and 0-59 minutes, malformed entries and ``0:0-0:0`` are dropped.
    Times are minutes after midnight as written, so a close after midnight
    (``18:0-2:0``) is a small number.
    """
    pairs = businesses.select(
        "business_id", "city", "state",
        F.explode(F.arrays_zip(
            F.regexp_extract_all("hours", F.lit(JSON_MEMBER), F.lit(1)).alias("day"),
            F.regexp_extract_all("hours", F.lit(JSON_MEMBER), F.lit(2)).alias("span"))).alias("e"))
    parts = [F.regexp_extract("e.span", HOURS_ENTRY, i) for i in range(1, 5)]
    h1, m1, h2, m2 = [F.when(p != "", p.cast("int")) for p in parts]
    ok = (h1.isNotNull() & (h1 <= 23) & (m1 <= 59) & (h2 <= 23) & (m2 <= 59)
          & ~((h1 == 0) & (m1 == 0) & (h2 == 0) & (m2 == 0)))
    return (pairs.filter(ok)
            .select("business_id", "city", "state", F.col("e.day").alias("day"),
                    (h1 * 60 + m1).alias("open_min"), (h2 * 60 + m2).alias("close_min")))


DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
DAY_MINUTES, WEEK_MINUTES = 1440, 7 * 1440


def open_over_week(hours: DataFrame) -> DataFrame:
    """``(city, state, from_minute, to_minute, open)``: how many businesses of a city are open, minute by minute.

    ``hours`` comes from :func:`business_hours`.  One row for each longest stretch of the week
    (minute 0 is Monday 0:00) with the same number.  A business that closes no later than
    it opens closes on the next day, and Sunday runs on into Monday.  Overlapping entries of
    a business count once.

    Only the minutes where something opens or closes are counted, so a city of any size has
    at most one row for each minute of the week when they are put in order.
    """
    day = F.array_position(F.array(*map(F.lit, DAYS)), F.col("day")).cast("int") - 1
    start = day * DAY_MINUTES + F.col("open_min")
    length = F.pmod(F.col("close_min") - F.col("open_min") - 1, F.lit(DAY_MINUTES)) + 1
    # What runs over the end of the week goes on at its start.
    spans = (clean_place(hours).where(day >= 0).select("city", "state", "business_id", F.explode(F.array(
        F.struct(start.alias("start"), F.least(start + length, F.lit(WEEK_MINUTES)).alias("end")),
        F.struct(F.lit(0).alias("start"), (start + length - WEEK_MINUTES).alias("end")))).alias("s"))
        .select("city", "state", "business_id", "s.*").where("start < end"))
    own = Window.partitionBy("city", "state", "business_id").orderBy("start", "end")
    reached = F.coalesce(F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    apart = (spans.withColumn("_reached", reached).where(F.col("end") > F.col("_reached"))
             .withColumn("start", F.greatest("start", "_reached")))
    changes = (apart.select("city", "state", F.explode(F.array(
        F.struct(F.col("start").alias("minute"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change")),
        F.struct(F.lit(0).alias("minute"), F.lit(0).alias("change")))).alias("c"))
        .select("city", "state", "c.*").where(F.col("minute") < WEEK_MINUTES)
        .groupBy("city", "state", "minute").agg(F.sum("change").alias("change"))
        .where("change != 0 or minute = 0"))
    in_order = Window.partitionBy("city", "state").orderBy("minute")
    return changes.select(
        "city", "state", F.col("minute").alias("from_minute"),
        F.lead("minute", 1, WEEK_MINUTES).over(in_order).alias("to_minute"), F.sum("change").over(in_order).alias("open"))


def clock(minutes: Column) -> Column:
    """Minutes after midnight as ``HH:MM``."""
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))


def city_median_closing(hours: DataFrame) -> DataFrame:
    """``(city, state, closing_time)``: lower median closing time per city as ``HH:MM``.

    Each valid (business, day) entry is one observation; for an even count the
    smaller middle value is taken (``percentile_disc(0.5)``).
    """
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY close_min)")
    return (clean_place(hours).groupBy("city", "state")
            .agg(clock(median).alias("closing_time")))


def city_closing_order() -> list[Column]:
    """Report order of :func:`city_median_closing`: latest first, then city and state."""
    return [F.col("closing_time").desc(), F.col("city").asc(), F.col("state").asc()]


def city_median_closing_approx(hours: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(city, state, closing_min)``: approximate median closing minute per city.

    ``percentile_approx`` keeps a bounded quantile summary per city, merged
    across tasks; its rank error is at most 1/``accuracy`` of the count.
    """
    return (clean_place(hours).groupBy("city", "state")
            .agg(F.percentile_approx("close_min", 0.5, accuracy).cast("int").alias("closing_min")))


def filter_businesses(businesses: DataFrame, stars: float = 5.0, city: str = "Champaign",
                      state: str = "IL") -> DataFrame:
    """Businesses whose stored stars, city and state equal the parameters exactly."""
    return businesses.filter((F.col("stars") == stars) & (F.col("city") == city)
                             & (F.col("state") == state))


def top_checkin_state(checkins: DataFrame, businesses: DataFrame, k: int = 1) -> DataFrame:
    """``(state, checkins)``: the ``k`` states whose businesses have the most check-ins.

    Check-ins are summed per business first (a partial aggregation that shrinks
    them to one row per business), then joined to businesses with a state;
    unknown businesses and empty states drop out.  States compare as stored.
    """
    per_business = checkins.groupBy("business_id").agg(F.sum("n").alias("n"))
    located = businesses.select("business_id", "state") \
        .filter(F.col("state").isNotNull() & (F.col("state") != ""))
    per_state = (per_business.join(located, "business_id")
                 .groupBy("state").agg(F.sum("n").alias("checkins")))
    return top_k(per_state, k, [F.col("checkins").desc(), F.col("state").asc()]) \
        .select("state", "checkins")


def area_points(businesses: DataFrame, cities=("champaign", "urbana", "savoy"),
                state: str = "IL") -> DataFrame:
    """``(business_id, latitude, longitude)`` of businesses in an area.

    City matched trimmed and case-insensitively against ``cities``; state
    trimmed and upper-cased; coordinates must be present.
    """
    return (businesses
            .filter(F.lower(trim_whitespace("city")).isin(*[c.lower() for c in cities])
                    & (F.upper(trim_whitespace("state")) == state.upper())
                    & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("business_id", "latitude", "longitude")
            .dropDuplicates(["business_id"]))
