"""Declared schemas of the raw tables and column lists of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

SERIES_KEY = ["city", "landmark_id"]
WEEK_KEY = ["city", "landmark_id", "week_start"]

LANDMARK_STRUCT = T.StructType(
    [
        T.StructField("landmark_id", T.StringType()),
        T.StructField("landmark_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ticket_price", T.DoubleType()),
        T.StructField("indoor_outdoor", T.StringType()),
        T.StructField("avg_visit_time_min", T.IntegerType()),
        T.StructField("popularity_base_score", T.DoubleType()),
    ]
)

VISITS = T.StructType(
    [
        T.StructField("visit_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("landmark_id", T.StringType()),
        T.StructField("visit_timestamp", T.TimestampNTZType()),
        T.StructField("party_size", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("referral_source", T.StringType()),
        T.StructField("session_duration_sec", T.IntegerType()),
        T.StructField("is_returning_user", T.BooleanType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CITY_CATALOG = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("demand_factor", T.DoubleType()),
        T.StructField("landmarks", T.ArrayType(LANDMARK_STRUCT)),
    ]
)

WEATHER_DAILY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CITY_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_intensity", T.IntegerType()),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("landmark_id", T.StringType()),
        T.StructField("week_start_date", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "visits": VISITS,
    "city_catalog": CITY_CATALOG,
    "weather_daily": WEATHER_DAILY,
    "city_events": CITY_EVENTS,
    "holidays": HOLIDAYS,
    "forecast_requests": FORECAST_REQUESTS,
}

# The catalogue as one row per city and landmark.
LANDMARK_META = T.StructType(
    [
        T.StructField("landmark_id", T.StringType()),
        T.StructField("landmark_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ticket_price", T.DoubleType()),
        T.StructField("indoor_outdoor", T.StringType()),
        T.StructField("avg_visit_time_min", T.IntegerType()),
        T.StructField("popularity_base_score", T.DoubleType()),
        T.StructField("demand_factor", T.DoubleType()),
    ]
)

# Tables that can be delivered as delimited text.
TEXT_SCHEMAS: dict[str, T.StructType] = {
    "visits": VISITS,
    "landmark_meta": LANDMARK_META,
    "weather_daily": WEATHER_DAILY,
    "city_events": CITY_EVENTS,
    "holidays": HOLIDAYS,
    "forecast_requests": FORECAST_REQUESTS,
}

# The weekly feature table: name and Spark type of each column, in order.
FEATURE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("city", T.StringType()),
    ("landmark_id", T.StringType()),
    ("week_start", T.DateType()),
    ("current_week_visit_count", T.DoubleType()),
    ("is_weekend_ratio", T.DoubleType()),
    ("returning_user_ratio", T.DoubleType()),
    ("avg_session_duration_sec", T.DoubleType()),
    ("avg_party_size", T.DoubleType()),
    ("landmark_name", T.StringType()),
    ("category", T.StringType()),
    ("ticket_price", T.DoubleType()),
    ("indoor_outdoor", T.StringType()),
    ("avg_visit_time_min", T.DoubleType()),
    ("popularity_base_score", T.DoubleType()),
    ("avg_temp", T.DoubleType()),
    ("rainy_days_count", T.DoubleType()),
    ("precipitation_sum", T.DoubleType()),
    ("hot_days_count", T.DoubleType()),
    ("events_count_week", T.DoubleType()),
    ("max_event_intensity", T.DoubleType()),
    ("week_of_year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("season", T.StringType()),
    ("is_holiday_week", T.IntegerType()),
    ("visits_last_week", T.DoubleType()),
    ("visits_last_2_weeks", T.DoubleType()),
    ("rolling_mean_4w", T.DoubleType()),
    ("rolling_std_4w", T.DoubleType()),
    ("next_week_visit_count", T.DoubleType()),
]
FEATURE_NAMES = [name for name, _ in FEATURE_COLUMNS]
LABEL = "next_week_visit_count"

# Model inputs: categorical columns one-hot encoded, then numeric columns unscaled.
CATEGORICAL_INPUTS = ["city", "landmark_id", "category", "indoor_outdoor", "season"]
NUMERIC_INPUTS = [
    "week_of_year",
    "month",
    "is_weekend_ratio",
    "is_holiday_week",
    "visits_last_week",
    "visits_last_2_weeks",
    "rolling_mean_4w",
    "rolling_std_4w",
    "ticket_price",
    "popularity_base_score",
    "avg_visit_time_min",
    "avg_temp",
    "rainy_days_count",
    "precipitation_sum",
    "hot_days_count",
    "events_count_week",
    "max_event_intensity",
    "current_week_visit_count",
    "returning_user_ratio",
    "avg_session_duration_sec",
    "avg_party_size",
]
