"""Weekly feature jobs: roll-ups, series windows and the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cleaning, weekly
from footfall.plans.reports import catalog_landmarks, deduplicated_visits
from footfall.schemas import WEEK_KEY
from footfall.session import dataset_store
from footfall.sources.raw import read_table
from footfall.sources.store import TableStore

FEATURE_TABLE = "weekly_features"


def weather_flag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = cleaning.latest_weather(read_table(spark, data_dir, "weather_daily"))
    return cleaning.weather_flags(weather)


def weekly_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_visits(deduplicated_visits(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str, keep_unlabeled: bool = False) -> DataFrame:
    """The weekly feature table computed from the raw tables of ``data_dir``."""
    return weekly.weekly_features(
        deduplicated_visits(spark, data_dir),
        catalog_landmarks(spark, data_dir),
        weather_flag_rows(spark, data_dir),
        read_table(spark, data_dir, "city_events"),
        read_table(spark, data_dir, "holidays"),
        keep_unlabeled=keep_unlabeled,
    )


def weekly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_visit_rows(spark, data_dir)


def weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_weather(weather_flag_rows(spark, data_dir))


def weekly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_events(read_table(spark, data_dir, "city_events"))


def holiday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.holiday_weeks(
        weekly_visit_rows(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.calendar_features(weekly_visit_rows(spark, data_dir))


def _windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.with_series_windows(weekly_visit_rows(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir).select(
        *WEEK_KEY, weekly.COUNT, "visits_last_week", "visits_last_2_weeks"
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir).select(*WEEK_KEY, "rolling_mean_4w")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir).select(*WEEK_KEY, "rolling_std_4w")


def lead_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir).select(*WEEK_KEY, "next_week_visit_count")


def weekly_visits_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_visits_filled(weekly_visit_rows(spark, data_dir))


def feature_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, dataset_store(spark, data_dir))


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, store it as Parquet replacing the old one, and return it."""
    store = feature_store(spark, data_dir)
    store.write(build_features(spark, data_dir), FEATURE_TABLE)
    return store.read(FEATURE_TABLE)
