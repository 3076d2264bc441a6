"""Latest-version deduplication, weather flags and the flattened catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.raw import nan_to_null


def latest_by(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in key and version are copies, so any of them may win. The
    ``row_number() = 1`` filter lets Spark apply a partial per-key limit
    before the shuffle, and columns a caller does not use are pruned below
    the window, so only what is needed crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_visits(visits: DataFrame) -> DataFrame:
    """Deduplicated visits: per ``visit_id`` the row with the latest ``received_at``."""
    return latest_by(visits, ["visit_id"], "received_at")


def latest_weather(weather: DataFrame) -> DataFrame:
    """One row per (city, date): the latest published version, NaN stored as NULL."""
    cleaned = nan_to_null(weather, ["temp_c", "precipitation_mm"])
    return latest_by(cleaned, ["city", "date"], "updated_at").select(
        "city", "date", "temp_c", "precipitation_mm", "updated_at"
    )


def weather_flags(
    weather: DataFrame,
    rain_mm: float = 3.0,
    hot_c: float = 28.0,
    cold_c: float = 8.0,
) -> DataFrame:
    """Daily weather with rainy, hot and cold flags; a NULL value gives false.

    ``weather`` is the latest-version table (see :func:`latest_weather`).
    """
    t, p = F.col("temp_c"), F.col("precipitation_mm")
    return weather.select(
        "city",
        "date",
        "temp_c",
        "precipitation_mm",
        F.coalesce(p > rain_mm, F.lit(False)).alias("is_rainy"),
        F.coalesce(t >= hot_c, F.lit(False)).alias("is_hot_day"),
        F.coalesce(t <= cold_c, F.lit(False)).alias("is_cold_day"),
    )


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One typed metadata row per (city, landmark_id) of the nested catalogue.

    The first entry of a city's list wins when a slug is listed twice;
    entries without a slug are dropped; text is kept exactly.
    """
    entries = catalog.select(
        "city",
        "demand_factor",
        F.posexplode("landmarks").alias("pos", "lm"),
    ).filter(F.col("lm.landmark_id").isNotNull())
    w = Window.partitionBy("city", "lm.landmark_id").orderBy("pos")
    return (
        entries.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(
            F.col("lm.landmark_id").alias("landmark_id"),
            F.col("lm.landmark_name").alias("landmark_name"),
            "city",
            F.col("lm.category").alias("category"),
            F.col("lm.ticket_price").alias("ticket_price"),
            F.col("lm.indoor_outdoor").alias("indoor_outdoor"),
            F.col("lm.avg_visit_time_min").alias("avg_visit_time_min"),
            F.col("lm.popularity_base_score").alias("popularity_base_score"),
            "demand_factor",
        )
    )


FLATTEN_CATALOG_SQL = """
WITH entries AS (
  SELECT c.city, c.demand_factor, u.lm, u.pos
  FROM city_catalog c,
       UNNEST(c.landmarks) WITH ORDINALITY AS u(lm, pos)
  WHERE u.lm.landmark_id IS NOT NULL
)
SELECT lm.landmark_id AS landmark_id, lm.landmark_name AS landmark_name, city,
       lm.category AS category, lm.ticket_price AS ticket_price,
       lm.indoor_outdoor AS indoor_outdoor,
       lm.avg_visit_time_min AS avg_visit_time_min,
       lm.popularity_base_score AS popularity_base_score, demand_factor
FROM entries
QUALIFY row_number() OVER (PARTITION BY city, lm.landmark_id ORDER BY pos) = 1
"""

WEATHER_FLAGS_SQL = """
WITH w AS (
  SELECT city, date,
         CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
         CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS precipitation_mm
  FROM weather_daily
  QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY updated_at DESC) = 1
)
SELECT city, date, temp_c, precipitation_mm,
       coalesce(precipitation_mm > 3, false) AS is_rainy,
       coalesce(temp_c >= 28, false) AS is_hot_day,
       coalesce(temp_c <= 8, false) AS is_cold_day
FROM w
"""
