import pytest

from footfall.operators import cleaning, reports
from footfall.plans import reports as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.top_landmarks, reports.TOP_LANDMARKS_SQL, True),
    (jobs.monthly_seasonality, reports.MONTHLY_SEASONALITY_SQL, True),
    (jobs.weekend_weekday_ratio, reports.WEEKEND_WEEKDAY_RATIO_SQL, True),
    (jobs.price_vs_demand, reports.PRICE_VS_DEMAND_SQL, True),
    (jobs.returning_user_impact, reports.RETURNING_USER_IMPACT_SQL, True),
    (jobs.referral_mix, reports.REFERRAL_MIX_SQL, True),
    (jobs.weekly_city_trend, reports.WEEKLY_CITY_TREND_SQL, True),
    (jobs.event_impact, reports.EVENT_IMPACT_SQL, True),
    (jobs.flatten_catalog, cleaning.FLATTEN_CATALOG_SQL, False),
    (jobs.weather_flags, cleaning.WEATHER_FLAGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, job, sql, ordered, folder):
    from tests.conftest import sf_dir

    data_dir = sf_dir(folder)
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered)
