"""Report jobs over the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cleaning, presence, reports, visitors
from footfall.sources.raw import read_table


def deduplicated_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_visits(read_table(spark, data_dir, "visits"))


def catalog_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flatten_catalog(read_table(spark, data_dir, "city_catalog"))


def top_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_landmarks(deduplicated_visits(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_seasonality(deduplicated_visits(spark, data_dir))


def weekend_weekday_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_weekday_ratio(deduplicated_visits(spark, data_dir))


def price_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_vs_demand(
        deduplicated_visits(spark, data_dir), catalog_landmarks(spark, data_dir)
    )


def returning_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.returning_user_impact(deduplicated_visits(spark, data_dir))


def referral_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.referral_mix(deduplicated_visits(spark, data_dir))


def weekly_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_city_trend(deduplicated_visits(spark, data_dir))


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_impact(
        deduplicated_visits(spark, data_dir), read_table(spark, data_dir, "city_events")
    )


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_landmarks(spark, data_dir)


def weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = cleaning.latest_weather(read_table(spark, data_dir, "weather_daily"))
    return cleaning.weather_flags(weather)


def landmark_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landmarks of a city the same people visit, for "visitors also went to" suggestions."""
    return visitors.landmark_affinity(deduplicated_visits(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors come back, by month and referral source of their first visit."""
    return visitors.visitor_retention(deduplicated_visits(spark, data_dir))


def visitor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long visitors stay in a city, how many landmarks they see there, and where they go next."""
    return presence.visitor_trips(deduplicated_visits(spark, data_dir))


def landmark_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people are at each landmark at the busiest moment of each day."""
    return presence.landmark_crowding(deduplicated_visits(spark, data_dir))
