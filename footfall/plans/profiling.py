"""Profiling and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import profiling
from footfall.plans.features import build_features, feature_store, weekly_visit_rows
from footfall.plans.reports import catalog_landmarks, deduplicated_visits
from footfall.schemas import RAW_SCHEMAS
from footfall.sources.raw import read_as_stored, read_table


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shapes({name: read_as_stored(spark, data_dir, name) for name in RAW_SCHEMAS})


def daily_visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.daily_visit_profile(deduplicated_visits(spark, data_dir))


def daily_visit_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.daily_visit_profile_approx(deduplicated_visits(spark, data_dir))


def referral_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.referral_share(deduplicated_visits(spark, data_dir))


def raw_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_quality_checks(
        read_as_stored(spark, data_dir, "visits"),
        read_table(spark, data_dir, "city_catalog"),
        read_table(spark, data_dir, "weather_daily"),
        read_table(spark, data_dir, "city_events"),
    )


def feature_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_quality_checks(
        build_features(spark, data_dir), weekly_visit_rows(spark, data_dir)
    )


def visits_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deduplicated visits into a clean table and a quarantine table.

    Both are stored (replacing earlier versions); the returned frame lists
    every visit_id with its status and reason.
    """
    marked = profiling.quarantine_reason(
        deduplicated_visits(spark, data_dir), catalog_landmarks(spark, data_dir)
    )
    store = feature_store(spark, data_dir)
    visit_columns = [f.name for f in RAW_SCHEMAS["visits"].fields]
    store.write(marked.filter("status = 'valid'").select(*visit_columns), "visits_clean")
    store.write(
        marked.filter("status = 'quarantined'").select(*visit_columns, "reason"),
        "visits_quarantined",
    )
    valid = store.read("visits_clean").selectExpr(
        "visit_id", "'valid' AS status", "CAST(NULL AS STRING) AS reason"
    )
    held = store.read("visits_quarantined").selectExpr(
        "visit_id", "'quarantined' AS status", "reason"
    )
    return valid.unionByName(held)


def orphan_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.orphan_landmarks(
        deduplicated_visits(spark, data_dir), catalog_landmarks(spark, data_dir)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrivals(read_table(spark, data_dir, "visits"))


def weekly_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.weekly_unique_visitors_approx(deduplicated_visits(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.ordered_preview(deduplicated_visits(spark, data_dir))


def returning_user_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.returning_user_flag(deduplicated_visits(spark, data_dir))
