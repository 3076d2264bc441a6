"""Context grid, demand index and seeded sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import context, sampling
from footfall.plans.features import weather_flag_rows
from footfall.plans.reports import catalog_landmarks, deduplicated_visits
from footfall.sources.raw import read_table

SAMPLE_SEED = 42
SAMPLE_DRAWS = 100_000


def daily_context_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.daily_context_grid(
        catalog_landmarks(spark, data_dir),
        weather_flag_rows(spark, data_dir),
        read_table(spark, data_dir, "city_events"),
    )


def demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.demand_score(daily_context_grid(spark, data_dir))


def weighted_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_DRAWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """``n`` landmark-days drawn in proportion to the demand index, with replacement."""
    return sampling.weighted_sample(
        demand_score(spark, data_dir), ["city", "landmark_id", "date"], "demand_score", n, seed
    )


def weighted_assign(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    return sampling.weighted_assign(deduplicated_visits(spark, data_dir), "user_id", seed)


def missing_referral_sources(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A likely referral source for every visit without one, drawn by the known shares in its city.

    Reports by source can then count all visits without changing a city's shares.
    """
    visits = deduplicated_visits(spark, data_dir)
    known = visits.filter(visits["referral_source"].isNotNull())
    shares = known.groupBy("city", "referral_source").agg(F.count("*").alias("weight"))
    missing = visits.filter(visits["referral_source"].isNull())
    return sampling.conditional_assign(missing, ["visit_id"], "city", shares, "referral_source", seed)
