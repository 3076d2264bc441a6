"""Physical plans keep work in the JVM, prune columns and limit before shuffling."""

import contextlib
import io

import pytest

from footfall.plans import evaluation, features, profiling, reports
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    reports.top_landmarks,
    reports.weekly_city_trend,
    reports.event_impact,
    features.build_features,
    profiling.returning_user_flag,
    profiling.late_arrivals,
    evaluation.naive_forecast,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_sql_jobs(spark, job):
    text = plan_text(job(spark, sf_dir("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES)


def test_dedup_limits_before_shuffle_and_prunes_columns(spark):
    text = plan_text(reports.top_landmarks(spark, sf_dir("sf0.01")))
    assert text.count("WindowGroupLimit") >= 2
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("party_size" not in s and "device" not in s for s in schemas)


def test_weekly_features_aggregates_partially(spark):
    text = plan_text(features.build_features(spark, sf_dir("sf0.01")))
    assert "HashAggregate" in text and "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
