"""Weekly roll-ups, calendar context and per-series window features.

Only :func:`weekly_visits` reads fact-sized data; it aggregates with a
partial (map-side) aggregate, so a landmark holding a large share of all
visits is collapsed to one row per task before anything is shuffled. Every
later step works on one row per series and week.

Series windows count **observed** weeks: a week without visits has no row,
so "last week" means the previous observed week of the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import is_weekend, season, week_start
from footfall.functions.joins import broadcast_if_small
from footfall.operators.cleaning import FLATTEN_CATALOG_SQL, WEATHER_FLAGS_SQL
from footfall.operators.reports import LATEST_VISITS_CTE
from footfall.schemas import FEATURE_COLUMNS, SERIES_KEY, WEEK_KEY

COUNT = "current_week_visit_count"


def series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy("week_start")


def weekly_visits(visits: DataFrame) -> DataFrame:
    """Per (city, landmark_id, Monday week): visit count and visit mix.

    ``visits`` must be deduplicated. Rows lacking city, slug or timestamp are
    left out; means skip NULLs and are NULL without input.
    """
    ts = F.col("visit_timestamp")
    return (
        visits.filter(
            F.col("city").isNotNull() & F.col("landmark_id").isNotNull() & ts.isNotNull()
        )
        .groupBy("city", "landmark_id", week_start(ts).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.avg(is_weekend(ts).cast("int")).alias("is_weekend_ratio"),
            F.avg(F.col("is_returning_user").cast("int")).alias("returning_user_ratio"),
            F.avg("session_duration_sec").alias("avg_session_duration_sec"),
            F.avg("party_size").alias("avg_party_size"),
        )
    )


def weekly_sums(visits: DataFrame, sign: int = 1) -> DataFrame:
    """Per (city, landmark_id, Monday week): the whole numbers behind :func:`weekly_visits`, times ``sign``.

    Sums of different visits can be added and taken off; see :func:`added_sums`.
    """
    ts = F.col("visit_timestamp")
    summed = {
        "weekend": is_weekend(ts).cast("int"),
        "returning": F.col("is_returning_user").cast("int"),
        "duration": F.col("session_duration_sec"),
        "party": F.col("party_size"),
    }
    known = visits.filter(F.col("city").isNotNull() & F.col("landmark_id").isNotNull() & ts.isNotNull())
    return known.groupBy("city", "landmark_id", week_start(ts).alias("week_start")).agg(
        (F.count(F.lit(1)) * sign).alias(COUNT),
        *((F.coalesce(F.sum(value), F.lit(0)) * sign).alias(f"{name}_sum") for name, value in summed.items()),
        *((F.count(value) * sign).alias(f"{name}_count") for name, value in summed.items()),
    )


def added_sums(sums: DataFrame) -> DataFrame:
    """Rows of :func:`weekly_sums` added up per series and week; weeks left without visits are dropped."""
    keys = ["city", "landmark_id", "week_start"]
    added = sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums.columns if c not in keys))
    return added.filter(F.col(COUNT) > 0)


def visits_of_sums(sums: DataFrame) -> DataFrame:
    """The rows of :func:`weekly_visits` from their sums."""
    means = {
        "weekend": "is_weekend_ratio",
        "returning": "returning_user_ratio",
        "duration": "avg_session_duration_sec",
        "party": "avg_party_size",
    }
    return sums.select(
        "city",
        "landmark_id",
        "week_start",
        COUNT,
        *(F.try_divide(F.col(f"{c}_sum").cast("double"), F.col(f"{c}_count").cast("double")).alias(mean) for c, mean in means.items()),
    )


def weekly_weather(flags: DataFrame) -> DataFrame:
    """Per (city, Monday week) weather summary from :func:`weather_flags` rows."""
    return flags.groupBy("city", week_start("date").alias("week_start")).agg(
        F.avg("temp_c").alias("avg_temp"),
        F.count_if("is_rainy").cast("double").alias("rainy_days_count"),
        F.coalesce(F.sum("precipitation_mm"), F.lit(0.0)).alias("precipitation_sum"),
        F.count_if("is_hot_day").cast("double").alias("hot_days_count"),
    )


def weekly_events(events: DataFrame) -> DataFrame:
    """Per (city, Monday week): number of event rows and strongest intensity (0 if none known)."""
    return events.groupBy("city", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("events_count_week"),
        F.coalesce(F.max("event_intensity"), F.lit(0)).alias("max_event_intensity"),
    )


def holiday_week_starts(holidays: DataFrame) -> DataFrame:
    """Distinct Monday weeks holding at least one holiday."""
    return (
        holidays.select(week_start("holiday_date").alias("week_start"))
        .filter(F.col("week_start").isNotNull())
        .distinct()
        .withColumn("_holiday", F.lit(1))
    )


def with_holiday_flag(weekly: DataFrame, holidays: DataFrame) -> DataFrame:
    """Adds ``is_holiday_week`` (1 or 0); holidays apply to every city."""
    weeks = broadcast_if_small(holiday_week_starts(holidays))
    return (
        weekly.join(weeks, "week_start", "left")
        .withColumn("is_holiday_week", F.coalesce(F.col("_holiday"), F.lit(0)).cast("int"))
        .drop("_holiday")
    )


def holiday_weeks(weekly: DataFrame, holidays: DataFrame) -> DataFrame:
    return with_holiday_flag(weekly.select(*WEEK_KEY), holidays).select(
        *WEEK_KEY, "is_holiday_week"
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """ISO week, month and season of the Monday ``week_start``."""
    return df.withColumns(
        {
            "week_of_year": F.weekofyear("week_start"),
            "month": F.month("week_start"),
            "season": season(F.month("week_start")),
        }
    )


def calendar_features(weekly: DataFrame) -> DataFrame:
    return with_calendar(weekly.select("week_start").distinct())


def with_series_windows(weekly: DataFrame) -> DataFrame:
    """Adds lags, rolling mean and std of up to four earlier rows, and the next row's count.

    One window specification, so Spark sorts each series once for all five
    columns.
    """
    w = series_window()
    prev4 = w.rowsBetween(-4, -1)
    n = F.col(COUNT)
    return weekly.withColumns(
        {
            "visits_last_week": F.lag(n, 1).over(w),
            "visits_last_2_weeks": F.lag(n, 2).over(w),
            "rolling_mean_4w": F.when(F.count(n).over(prev4) >= 2, F.avg(n).over(prev4)),
            "rolling_std_4w": F.coalesce(F.stddev_samp(n).over(prev4), F.lit(0.0)),
            "next_week_visit_count": F.lead(n, 1).over(w),
        }
    )


def weekly_visits_filled(weekly: DataFrame) -> DataFrame:
    """Every Monday between a series' first and last observed week; gaps are zero weeks."""
    bounds = weekly.groupBy(*SERIES_KEY).agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")
    )
    grid = bounds.select(
        *SERIES_KEY,
        F.explode(
            F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))
        ).alias("week_start"),
    )
    joined = grid.join(weekly.withColumn("_seen", F.lit(True)), WEEK_KEY, "left")
    return joined.select(
        *WEEK_KEY,
        F.coalesce(F.col(COUNT), F.lit(0)).cast("bigint").alias(COUNT),
        "is_weekend_ratio",
        "returning_user_ratio",
        "avg_session_duration_sec",
        "avg_party_size",
        F.col("_seen").isNull().alias("filled"),
    )


def weekly_features(
    visits: DataFrame,
    landmarks: DataFrame,
    weather_flags: DataFrame,
    events: DataFrame,
    holidays: DataFrame,
    keep_unlabeled: bool = False,
) -> DataFrame:
    """The 29-column weekly feature table.

    ``visits`` deduplicated, ``landmarks`` from :func:`flatten_catalog`,
    ``weather_flags`` from :func:`weather_flags`. Rows without both lags, a
    rolling mean and a label are dropped; with ``keep_unlabeled`` each
    series' last observed week is kept with a NULL label so that it can be
    forecast.
    """
    return features_of_weeks(weekly_visits(visits), landmarks, weather_flags, events, holidays, keep_unlabeled)


def features_of_weeks(
    weekly: DataFrame,
    landmarks: DataFrame,
    weather_flags: DataFrame,
    events: DataFrame,
    holidays: DataFrame,
    keep_unlabeled: bool = False,
) -> DataFrame:
    """:func:`weekly_features` from the rows of :func:`weekly_visits`."""
    meta = broadcast_if_small(
        landmarks.select(
            *SERIES_KEY,
            "landmark_name",
            "category",
            "ticket_price",
            "indoor_outdoor",
            F.col("avg_visit_time_min").cast("double").alias("avg_visit_time_min"),
            "popularity_base_score",
        )
    )
    context = weekly_weather(weather_flags).join(
        weekly_events(events), ["city", "week_start"], "full"
    )
    wide = (
        weekly.join(meta, SERIES_KEY, "left")
        .join(broadcast_if_small(context), ["city", "week_start"], "left")
        .fillna(0, subset=["events_count_week", "max_event_intensity"])
    )
    wide = with_holiday_flag(with_calendar(wide), holidays)
    wide = with_series_windows(wide)
    required = ["visits_last_week", "visits_last_2_weeks", "rolling_mean_4w"]
    if not keep_unlabeled:
        required.append("next_week_visit_count")
    wide = wide.dropna(subset=required)
    return wide.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in FEATURE_COLUMNS])


# Reference SQL (DuckDB) for the weekly operators, over the raw tables.

WEEKLY_VISITS_CTES = f"""{LATEST_VISITS_CTE},
weekly AS (
  SELECT city, landmark_id, date_trunc('week', visit_timestamp)::DATE AS week_start,
         count(*)::BIGINT AS current_week_visit_count,
         avg(CASE WHEN isodow(visit_timestamp) >= 6 THEN 1 ELSE 0 END) AS is_weekend_ratio,
         avg(is_returning_user::INTEGER) AS returning_user_ratio,
         avg(session_duration_sec) AS avg_session_duration_sec,
         avg(party_size) AS avg_party_size
  FROM latest_visits
  WHERE city IS NOT NULL AND landmark_id IS NOT NULL AND visit_timestamp IS NOT NULL
  GROUP BY 1, 2, 3
)"""

SERIES_WINDOWS_SQL = """
WINDOW w AS (PARTITION BY city, landmark_id ORDER BY week_start),
       f AS (PARTITION BY city, landmark_id ORDER BY week_start
             ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)"""

WEEKLY_VISITS_SQL = f"WITH {WEEKLY_VISITS_CTES} SELECT * FROM weekly"

LAG_FEATURES_SQL = f"""WITH {WEEKLY_VISITS_CTES}
SELECT city, landmark_id, week_start, current_week_visit_count,
       lag(current_week_visit_count, 1) OVER w AS visits_last_week,
       lag(current_week_visit_count, 2) OVER w AS visits_last_2_weeks
FROM weekly {SERIES_WINDOWS_SQL}
"""

ROLLING_MEAN_SQL = f"""WITH {WEEKLY_VISITS_CTES}
SELECT city, landmark_id, week_start,
       CASE WHEN count(current_week_visit_count) OVER f >= 2
            THEN avg(current_week_visit_count) OVER f END AS rolling_mean_4w
FROM weekly {SERIES_WINDOWS_SQL}
"""

ROLLING_STD_SQL = f"""WITH {WEEKLY_VISITS_CTES}
SELECT city, landmark_id, week_start,
       coalesce(stddev_samp(current_week_visit_count) OVER f, 0)::DOUBLE AS rolling_std_4w
FROM weekly {SERIES_WINDOWS_SQL}
"""

LEAD_LABEL_SQL = f"""WITH {WEEKLY_VISITS_CTES}
SELECT city, landmark_id, week_start,
       lead(current_week_visit_count, 1) OVER w AS next_week_visit_count
FROM weekly {SERIES_WINDOWS_SQL}
"""

SEASON_SQL = """CASE WHEN month(week_start) IN (12, 1, 2) THEN 'winter'
            WHEN month(week_start) IN (3, 4, 5) THEN 'spring'
            WHEN month(week_start) IN (6, 7, 8) THEN 'summer'
            ELSE 'autumn' END"""

CALENDAR_FEATURES_SQL = f"""WITH {WEEKLY_VISITS_CTES}
SELECT week_start, weekofyear(week_start)::INTEGER AS week_of_year,
       month(week_start)::INTEGER AS month, {SEASON_SQL} AS season
FROM (SELECT DISTINCT week_start FROM weekly)
"""

HOLIDAY_WEEKS_CTE = """holiday_weeks AS (
  SELECT DISTINCT date_trunc('week', holiday_date)::DATE AS week_start FROM holidays
)"""

HOLIDAY_WEEKS_SQL = f"""WITH {WEEKLY_VISITS_CTES}, {HOLIDAY_WEEKS_CTE}
SELECT w.city, w.landmark_id, w.week_start,
       (h.week_start IS NOT NULL)::INTEGER AS is_holiday_week
FROM weekly w LEFT JOIN holiday_weeks h ON w.week_start = h.week_start
"""

WEEKLY_WEATHER_CTE = f"""weather_flags AS ({WEATHER_FLAGS_SQL}),
weekly_weather AS (
  SELECT city, date_trunc('week', date)::DATE AS week_start,
         avg(temp_c) AS avg_temp,
         count(*) FILTER (WHERE is_rainy)::DOUBLE AS rainy_days_count,
         coalesce(sum(precipitation_mm), 0)::DOUBLE AS precipitation_sum,
         count(*) FILTER (WHERE is_hot_day)::DOUBLE AS hot_days_count
  FROM weather_flags GROUP BY 1, 2
)"""

WEEKLY_WEATHER_SQL = f"WITH {WEEKLY_WEATHER_CTE} SELECT * FROM weekly_weather"

WEEKLY_EVENTS_CTE = """weekly_events AS (
  SELECT city, date_trunc('week', date)::DATE AS week_start,
         count(*)::BIGINT AS events_count_week,
         coalesce(max(event_intensity), 0)::INTEGER AS max_event_intensity
  FROM city_events GROUP BY 1, 2
)"""

WEEKLY_EVENTS_SQL = f"WITH {WEEKLY_EVENTS_CTE} SELECT * FROM weekly_events"

WEEKLY_VISITS_FILLED_SQL = f"""WITH {WEEKLY_VISITS_CTES},
bounds AS (
  SELECT city, landmark_id, min(week_start) AS a, max(week_start) AS b FROM weekly GROUP BY 1, 2
),
grid AS (
  SELECT city, landmark_id, unnest(generate_series(a, b, INTERVAL 7 DAY))::DATE AS week_start
  FROM bounds
)
SELECT g.city, g.landmark_id, g.week_start,
       coalesce(w.current_week_visit_count, 0)::BIGINT AS current_week_visit_count,
       w.is_weekend_ratio, w.returning_user_ratio, w.avg_session_duration_sec, w.avg_party_size,
       (w.week_start IS NULL) AS filled
FROM grid g LEFT JOIN weekly w
  ON g.city = w.city AND g.landmark_id = w.landmark_id AND g.week_start = w.week_start
"""

# The whole feature table, rows with every lag, rolling mean and label present.
FEATURE_ROWS_CTES = f"""{WEEKLY_VISITS_CTES},
catalog AS ({FLATTEN_CATALOG_SQL}),
{WEEKLY_WEATHER_CTE},
{WEEKLY_EVENTS_CTE},
{HOLIDAY_WEEKS_CTE},
wide AS (
  SELECT w.*, m.landmark_name, m.category, m.ticket_price, m.indoor_outdoor,
         m.avg_visit_time_min::DOUBLE AS avg_visit_time_min, m.popularity_base_score,
         ww.avg_temp, ww.rainy_days_count, ww.precipitation_sum, ww.hot_days_count,
         coalesce(e.events_count_week, 0)::DOUBLE AS events_count_week,
         coalesce(e.max_event_intensity, 0)::DOUBLE AS max_event_intensity,
         weekofyear(w.week_start)::INTEGER AS week_of_year,
         month(w.week_start)::INTEGER AS month,
         {SEASON_SQL.replace('week_start', 'w.week_start')} AS season,
         (h.week_start IS NOT NULL)::INTEGER AS is_holiday_week
  FROM weekly w
  LEFT JOIN catalog m ON w.city = m.city AND w.landmark_id = m.landmark_id
  LEFT JOIN weekly_weather ww ON w.city = ww.city AND w.week_start = ww.week_start
  LEFT JOIN weekly_events e ON w.city = e.city AND w.week_start = e.week_start
  LEFT JOIN holiday_weeks h ON w.week_start = h.week_start
),
windowed AS (
  SELECT *,
         lag(current_week_visit_count, 1) OVER w AS visits_last_week,
         lag(current_week_visit_count, 2) OVER w AS visits_last_2_weeks,
         CASE WHEN count(current_week_visit_count) OVER f >= 2
              THEN avg(current_week_visit_count) OVER f END AS rolling_mean_4w,
         coalesce(stddev_samp(current_week_visit_count) OVER f, 0) AS rolling_std_4w,
         lead(current_week_visit_count, 1) OVER w AS next_week_visit_count
  FROM wide {SERIES_WINDOWS_SQL}
),
features AS (
  SELECT city, landmark_id, week_start,
         current_week_visit_count::DOUBLE AS current_week_visit_count,
         is_weekend_ratio, returning_user_ratio, avg_session_duration_sec, avg_party_size,
         landmark_name, category, ticket_price, indoor_outdoor, avg_visit_time_min,
         popularity_base_score, avg_temp, rainy_days_count, precipitation_sum, hot_days_count,
         events_count_week, max_event_intensity, week_of_year, month, season, is_holiday_week,
         visits_last_week::DOUBLE AS visits_last_week,
         visits_last_2_weeks::DOUBLE AS visits_last_2_weeks,
         rolling_mean_4w::DOUBLE AS rolling_mean_4w, rolling_std_4w::DOUBLE AS rolling_std_4w,
         next_week_visit_count::DOUBLE AS next_week_visit_count
  FROM windowed
  WHERE visits_last_week IS NOT NULL AND visits_last_2_weeks IS NOT NULL
    AND rolling_mean_4w IS NOT NULL AND next_week_visit_count IS NOT NULL
)"""

WEEKLY_FEATURES_SQL = f"WITH {FEATURE_ROWS_CTES} SELECT * FROM features"
