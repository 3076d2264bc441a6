"""Calendar spine, the landmark-by-day context grid and the rule-based demand index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.joins import broadcast_if_small
from footfall.operators.cleaning import FLATTEN_CATALOG_SQL, WEATHER_FLAGS_SQL

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)

# Demand index factors (defaults of demand_score).
BASE_INTERCEPT = 32.0
BASE_PER_POPULARITY = 140.0
MONTH_FACTORS = {
    1.35: [6, 7, 8],
    1.15: [4, 5, 9, 10],
    0.95: [11, 12],
}
OTHER_MONTH_FACTOR = 0.88
WEEKEND_FACTOR = 1.20
EVENT_FACTOR_PER_INTENSITY = 0.12
RAIN_OUTDOOR_FACTOR = 0.72
RAIN_INDOOR_FACTOR = 1.04
HOT_ABOVE_C, HOT_FACTOR = 31.0, 0.88
COLD_BELOW_C, COLD_FACTOR = 6.0, 0.84
MILD_OUTDOOR_FACTOR = 1.04
PRICE_SCALE = 120.0
SCORE_FLOOR = 0.2


def calendar_spine(spark, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with month and weekday."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(
        "date",
        F.month("date").alias("month"),
        F.weekday("date").alias("day_of_week"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def strongest_events(events: DataFrame) -> DataFrame:
    """Per (city, date): the event with the highest intensity (NULL as 0), ties by lowest id."""
    w = Window.partitionBy("city", "date").orderBy(
        F.coalesce(F.col("event_intensity"), F.lit(0)).desc(), F.col("event_id")
    )
    return (
        events.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(
            "city",
            "date",
            F.coalesce(F.col("event_intensity"), F.lit(0)).alias("event_intensity"),
            F.lower(F.regexp_replace("event_type", r"(?U)^\s+|\s+$", "")).alias("event_type"),
        )
    )


def daily_context_grid(
    landmarks: DataFrame,
    weather_flags: DataFrame,
    events: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Every catalogue landmark on every day, with that day's weather and strongest event.

    Each landmark row generates its own days, so the grid is built where the
    landmark rows already are, without a join. Weather and event days are
    then joined on (city, date).
    """
    grid = landmarks.select(
        "city",
        "landmark_id",
        "indoor_outdoor",
        "popularity_base_score",
        "ticket_price",
        "demand_factor",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"),
    )
    weather = broadcast_if_small(
        weather_flags.select("city", "date", "temp_c", "precipitation_mm", "is_rainy")
    )
    top_events = broadcast_if_small(strongest_events(events))
    return (
        grid.join(weather, ["city", "date"], "left")
        .join(top_events, ["city", "date"], "left")
        .select(
            "city",
            "landmark_id",
            "date",
            F.month("date").alias("month"),
            (F.weekday("date") >= 5).alias("is_weekend"),
            "indoor_outdoor",
            "popularity_base_score",
            "ticket_price",
            "demand_factor",
            "temp_c",
            "precipitation_mm",
            "is_rainy",
            F.coalesce(F.col("event_intensity"), F.lit(0)).alias("event_intensity"),
            F.coalesce(F.col("event_type"), F.lit("none")).alias("event_type"),
        )
    )


def _month_factor(month):
    expr = None
    for factor, months in MONTH_FACTORS.items():
        expr = (F.when if expr is None else expr.when)(month.isin(months), F.lit(factor))
    return expr.otherwise(F.lit(OTHER_MONTH_FACTOR))


def with_demand_score(grid: DataFrame) -> DataFrame:
    """Adds ``demand_score``: max(floor, product of the factors); NULL without price or popularity."""
    outdoor = F.col("indoor_outdoor") == "outdoor"
    indoor = F.col("indoor_outdoor") == "indoor"
    rainy = F.coalesce(F.col("is_rainy"), F.lit(False))
    temp = F.col("temp_c")
    base = F.lit(BASE_INTERCEPT) + F.lit(BASE_PER_POPULARITY) * F.col("popularity_base_score")
    weekend = F.when(F.col("is_weekend"), F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    event = F.lit(1.0) + F.lit(EVENT_FACTOR_PER_INTENSITY) * F.col("event_intensity")
    rain = (
        F.when(rainy & F.coalesce(outdoor, F.lit(False)), F.lit(RAIN_OUTDOOR_FACTOR))
        .when(rainy & F.coalesce(indoor, F.lit(False)), F.lit(RAIN_INDOOR_FACTOR))
        .otherwise(F.lit(1.0))
    )
    temperature = (
        F.when(~F.coalesce(outdoor, F.lit(False)), F.lit(1.0))
        .when(temp > HOT_ABOVE_C, F.lit(HOT_FACTOR))
        .when(temp < COLD_BELOW_C, F.lit(COLD_FACTOR))
        .otherwise(F.lit(MILD_OUTDOOR_FACTOR))
    )
    city = F.coalesce(F.col("demand_factor"), F.lit(1.0))
    price = F.exp(-F.col("ticket_price") / F.lit(PRICE_SCALE))
    product = base * _month_factor(F.col("month")) * weekend * event * rain * temperature * city * price
    score = F.when(
        F.col("popularity_base_score").isNotNull() & F.col("ticket_price").isNotNull(),
        F.greatest(F.lit(SCORE_FLOOR), product),
    )
    return grid.withColumn("demand_score", score)


def demand_score(grid: DataFrame) -> DataFrame:
    return with_demand_score(grid).select("city", "landmark_id", "date", "demand_score")


# Reference SQL (DuckDB) over the raw tables, default calendar range.
CONTEXT_GRID_CTES = f"""catalog AS ({FLATTEN_CATALOG_SQL}),
weather_flags AS ({WEATHER_FLAGS_SQL}),
top_events AS (
  SELECT city, date, coalesce(event_intensity, 0)::INTEGER AS event_intensity,
         lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS event_type
  FROM city_events
  QUALIFY row_number() OVER (PARTITION BY city, date
                             ORDER BY coalesce(event_intensity, 0) DESC, event_id) = 1
),
days AS (
  SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date
),
grid AS (
  SELECT c.city, c.landmark_id, d.date, month(d.date)::INTEGER AS month,
         isodow(d.date) >= 6 AS is_weekend, c.indoor_outdoor, c.popularity_base_score,
         c.ticket_price, c.demand_factor, w.temp_c, w.precipitation_mm, w.is_rainy,
         coalesce(e.event_intensity, 0)::INTEGER AS event_intensity,
         coalesce(e.event_type, 'none') AS event_type
  FROM catalog c CROSS JOIN days d
  LEFT JOIN weather_flags w ON w.city = c.city AND w.date = d.date
  LEFT JOIN top_events e ON e.city = c.city AND e.date = d.date
)"""

DAILY_CONTEXT_GRID_SQL = f"WITH {CONTEXT_GRID_CTES} SELECT * FROM grid"

DEMAND_SCORE_SQL = f"""WITH {CONTEXT_GRID_CTES}
SELECT city, landmark_id, date,
  CASE WHEN popularity_base_score IS NULL OR ticket_price IS NULL THEN NULL
  ELSE greatest(0.2,
    (32 + 140 * popularity_base_score)
    * CASE WHEN month IN (6, 7, 8) THEN 1.35 WHEN month IN (4, 5, 9, 10) THEN 1.15
           WHEN month IN (11, 12) THEN 0.95 ELSE 0.88 END
    * CASE WHEN is_weekend THEN 1.2 ELSE 1.0 END
    * (1 + 0.12 * event_intensity)
    * CASE WHEN coalesce(is_rainy, false) AND indoor_outdoor = 'outdoor' THEN 0.72
           WHEN coalesce(is_rainy, false) AND indoor_outdoor = 'indoor' THEN 1.04 ELSE 1.0 END
    * CASE WHEN indoor_outdoor IS DISTINCT FROM 'outdoor' THEN 1.0
           WHEN temp_c > 31 THEN 0.88 WHEN temp_c < 6 THEN 0.84 ELSE 1.04 END
    * coalesce(demand_factor, 1.0)
    * exp(-ticket_price / 120.0))
  END AS demand_score
FROM grid
"""
