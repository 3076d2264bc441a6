"""The eight analytical reports over deduplicated visits.

Each report aggregates the fact table first (partial aggregation on the map
side, then one shuffle of small partial results) and only then joins or
sorts, so skewed keys such as one very busy landmark never reach a single
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import day_of, is_weekend, week_start
from footfall.operators.cleaning import FLATTEN_CATALOG_SQL

# Deduplicated visits as a DuckDB common table expression, shared by the
# reference SQL of every visits report below.
LATEST_VISITS_CTE = """
latest_visits AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) = 1
)"""


def top_landmarks(visits: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` series with the most visits; NULL city or slug is its own group."""
    return (
        visits.groupBy("city", "landmark_id")
        .agg(F.count(F.lit(1)).alias("total_visits"))
        .orderBy(
            F.col("total_visits").desc(),
            F.col("city").asc_nulls_first(),
            F.col("landmark_id").asc_nulls_first(),
        )
        .limit(n)
    )


TOP_LANDMARKS_SQL = f"""
WITH {LATEST_VISITS_CTE}
SELECT city, landmark_id, count(*)::BIGINT AS total_visits
FROM latest_visits GROUP BY city, landmark_id
ORDER BY total_visits DESC, city ASC NULLS FIRST, landmark_id ASC NULLS FIRST
LIMIT 20
"""


def monthly_seasonality(visits: DataFrame) -> DataFrame:
    """Visits per city and month number, years pooled."""
    return (
        visits.groupBy("city", F.month("visit_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("monthly_visits"))
        .orderBy(F.col("city").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


MONTHLY_SEASONALITY_SQL = f"""
WITH {LATEST_VISITS_CTE}
SELECT city, month(visit_timestamp)::INTEGER AS month, count(*)::BIGINT AS monthly_visits
FROM latest_visits GROUP BY 1, 2
ORDER BY city ASC NULLS FIRST, month ASC NULLS FIRST
"""


def weekend_weekday_ratio(visits: DataFrame) -> DataFrame:
    """Per city, weekend and weekday visit counts and their ratio (4 places)."""
    weekend = is_weekend("visit_timestamp")
    agg = visits.groupBy("city").agg(
        F.count_if(weekend).alias("weekend_visits"),
        F.count_if(~weekend).alias("weekday_visits"),
    )
    ratio = F.round(
        F.try_divide(F.col("weekend_visits").cast("double"), F.col("weekday_visits")), 4
    )
    return agg.withColumn("weekend_weekday_ratio", ratio).orderBy(
        F.col("weekend_weekday_ratio").desc_nulls_last(), F.col("city").asc_nulls_first()
    )


# Rounds the integer ratio half away from zero with integer arithmetic, which
# is exact where floating-point rounding of a quotient is not.
WEEKEND_WEEKDAY_RATIO_SQL = f"""
WITH {LATEST_VISITS_CTE},
c AS (
  SELECT city,
         count(*) FILTER (WHERE isodow(visit_timestamp) >= 6)::BIGINT AS weekend_visits,
         count(*) FILTER (WHERE isodow(visit_timestamp) <= 5)::BIGINT AS weekday_visits
  FROM latest_visits GROUP BY city
)
SELECT city, weekend_visits, weekday_visits,
       CASE WHEN weekday_visits = 0 THEN NULL
            ELSE ((weekend_visits * 20000 + weekday_visits) // (2 * weekday_visits))::DOUBLE / 10000
       END AS weekend_weekday_ratio
FROM c
ORDER BY weekend_weekday_ratio DESC NULLS LAST, city ASC NULLS FIRST
"""


def price_vs_demand(visits: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Every catalogue landmark with price, popularity and visit count (0 when unvisited).

    Visits are counted per series before the join, so the join sees one row
    per series instead of one per visit.
    """
    counts = (
        visits.filter(F.col("visit_id").isNotNull())
        .groupBy("city", "landmark_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    meta = landmarks.select("city", "landmark_id", "ticket_price", "popularity_base_score")
    return (
        meta.join(counts, ["city", "landmark_id"], "left")
        .select(
            "city",
            "landmark_id",
            "ticket_price",
            "popularity_base_score",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("visits_count"),
        )
        .orderBy(
            F.col("city").asc_nulls_first(),
            F.col("visits_count").desc(),
            F.col("landmark_id").asc_nulls_first(),
        )
    )


PRICE_VS_DEMAND_SQL = f"""
WITH {LATEST_VISITS_CTE},
catalog AS ({FLATTEN_CATALOG_SQL}),
counts AS (
  SELECT city, landmark_id, count(*) AS n FROM latest_visits
  WHERE visit_id IS NOT NULL GROUP BY 1, 2
)
SELECT m.city, m.landmark_id, m.ticket_price, m.popularity_base_score,
       coalesce(c.n, 0)::BIGINT AS visits_count
FROM catalog m LEFT JOIN counts c ON m.city = c.city AND m.landmark_id = c.landmark_id
ORDER BY m.city ASC NULLS FIRST, visits_count DESC, m.landmark_id ASC NULLS FIRST
"""


def returning_user_impact(visits: DataFrame) -> DataFrame:
    """Count, mean session duration and mean party size per city and returning flag."""
    return (
        visits.groupBy("city", F.col("is_returning_user").cast("int").alias("is_returning_user"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.round(F.avg("session_duration_sec"), 2).alias("avg_session_duration"),
            F.round(F.avg("party_size"), 2).alias("avg_party_size"),
        )
        .orderBy(F.col("city").asc_nulls_first(), F.col("is_returning_user").desc_nulls_last())
    )


RETURNING_USER_IMPACT_SQL = f"""
WITH {LATEST_VISITS_CTE}
SELECT city, is_returning_user::INTEGER AS is_returning_user, count(*)::BIGINT AS visits,
       round(avg(session_duration_sec)::DECIMAL(38, 10), 2)::DOUBLE AS avg_session_duration,
       round(avg(party_size)::DECIMAL(38, 10), 2)::DOUBLE AS avg_party_size
FROM latest_visits GROUP BY 1, 2
ORDER BY city ASC NULLS FIRST, is_returning_user DESC NULLS LAST
"""


def referral_mix(visits: DataFrame) -> DataFrame:
    """Visit counts per city, year-month and referral source."""
    return (
        visits.groupBy(
            "city",
            F.date_format("visit_timestamp", "yyyy-MM").alias("ym"),
            "referral_source",
        )
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy(
            F.col("city").asc_nulls_first(),
            F.col("ym").asc_nulls_first(),
            F.col("visits").desc(),
            F.col("referral_source").asc_nulls_first(),
        )
    )


REFERRAL_MIX_SQL = f"""
WITH {LATEST_VISITS_CTE}
SELECT city, strftime(visit_timestamp, '%Y-%m') AS ym, referral_source, count(*)::BIGINT AS visits
FROM latest_visits GROUP BY 1, 2, 3
ORDER BY city ASC NULLS FIRST, ym ASC NULLS FIRST, visits DESC, referral_source ASC NULLS FIRST
"""


def weekly_city_trend(visits: DataFrame) -> DataFrame:
    """Visits per city and Monday week."""
    return (
        visits.groupBy("city", week_start("visit_timestamp").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("weekly_visits"))
        .orderBy(F.col("city").asc_nulls_first(), F.col("week_start").asc_nulls_first())
    )


WEEKLY_CITY_TREND_SQL = f"""
WITH {LATEST_VISITS_CTE}
SELECT city, date_trunc('week', visit_timestamp)::DATE AS week_start, count(*)::BIGINT AS weekly_visits
FROM latest_visits GROUP BY 1, 2
ORDER BY city ASC NULLS FIRST, week_start ASC NULLS FIRST
"""


def event_impact(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Mean daily visits and mean event intensity per city, on event and non-event days.

    Daily counts (one row per city-day) are joined to event days (one row per
    city-day), both already aggregated, on real dates.
    """
    daily = visits.groupBy("city", day_of("visit_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("daily_visits")
    )
    event_days = events.groupBy("city", "date").agg(
        F.max("event_intensity").alias("max_intensity"), F.lit(1).alias("has_event")
    )
    joined = daily.join(event_days, ["city", "date"], "left")
    return (
        joined.groupBy(
            "city", F.coalesce(F.col("has_event"), F.lit(0)).alias("has_event")
        )
        .agg(
            F.round(F.avg("daily_visits"), 2).alias("avg_daily_visits"),
            F.round(F.avg(F.coalesce(F.col("max_intensity"), F.lit(0))), 2).alias(
                "avg_event_intensity"
            ),
            F.count(F.lit(1)).alias("days_count"),
        )
        .orderBy(F.col("city").asc_nulls_first(), F.col("has_event").desc())
    )


EVENT_IMPACT_SQL = f"""
WITH {LATEST_VISITS_CTE},
daily AS (
  SELECT city, visit_timestamp::DATE AS d, count(*) AS n FROM latest_visits GROUP BY 1, 2
),
event_days AS (
  SELECT city, date AS d, max(event_intensity) AS mx FROM city_events GROUP BY 1, 2
)
SELECT daily.city, (event_days.d IS NOT NULL)::INTEGER AS has_event,
       round(avg(n)::DECIMAL(38, 10), 2)::DOUBLE AS avg_daily_visits,
       round(avg(coalesce(mx, 0))::DECIMAL(38, 10), 2)::DOUBLE AS avg_event_intensity,
       count(*)::BIGINT AS days_count
FROM daily LEFT JOIN event_days ON daily.city = event_days.city AND daily.d = event_days.d
GROUP BY 1, 2
ORDER BY daily.city ASC NULLS FIRST, has_event DESC
"""

