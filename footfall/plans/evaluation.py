"""Holdout and backtest jobs over the weekly feature table.

The report jobs here score stand-in predictions (naive, rolling mean and
lag-2 count) in place of fitted models, which checks the evaluation
machinery on exact numbers; :mod:`footfall.plans.modeling` scores the fitted
forest and seasonal ARIMA forecasts with the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import evaluation as ev
from footfall.plans.features import build_features, feature_store
from footfall.session import cut_lineage
from footfall.sources.sinks import write_csv

TEST_WEEKS = 12


def features_and_cutoff(spark: SparkSession, data_dir: str, test_weeks: int = TEST_WEEKS):
    """The feature table, materialised once in the checkpoint folder, and its cutoff."""
    features = cut_lineage(build_features(spark, data_dir))
    return features, ev.find_cutoff(features, test_weeks)


def stand_in_test_rows(spark: SparkSession, data_dir: str):
    features, cutoff = features_and_cutoff(spark, data_dir)
    return ev.with_stand_in_predictions(ev.test_rows(features, cutoff)), cutoff


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    features, cutoff = features_and_cutoff(spark, data_dir)
    return ev.with_split(features, cutoff).select("city", "landmark_id", "week_start", "split", "cutoff")


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.naive_forecast(build_features(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    features, cutoff = features_and_cutoff(spark, data_dir)
    return ev.regression_metrics(features, cutoff)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    test, cutoff = stand_in_test_rows(spark, data_dir)
    return ev.model_comparison(test, cutoff)


def metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    test, _ = stand_in_test_rows(spark, data_dir)
    return ev.metrics_by_city(test)


def metrics_by_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    test, _ = stand_in_test_rows(spark, data_dir)
    return ev.metrics_by_landmark(test)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with stand-in predictions, also written as CSV with a header."""
    test, _ = stand_in_test_rows(spark, data_dir)
    out = ev.holdout_predictions(test)
    write_csv(out, feature_store(spark, data_dir).root + "/reports/holdout_predictions")
    return out


def top_series_actual_vs_pred(spark: SparkSession, data_dir: str) -> DataFrame:
    test, _ = stand_in_test_rows(spark, data_dir)
    return ev.top_series_actual_vs_pred(test)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rolling_backtest(cut_lineage(build_features(spark, data_dir)), TEST_WEEKS)


def forecast_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    features, cutoff = features_and_cutoff(spark, data_dir)
    return ev.forecast_fallback(features, cutoff)
