import pytest

from footfall.plans import reports, sql_reports
from footfall.plans.features import feature_store
from footfall.plans.sql_reports import ScriptError, run_reports, statements
from footfall.sources.store import TableStore
from tests.oracle import assert_same_rows, rows_of_spark

NAMES = ["top_landmarks", "monthly_seasonality", "weekend_weekday_ratio", "price_vs_demand", "returning_user_impact", "referral_mix", "weekly_city_trend", "event_impact"]


def test_reports_equal_the_jobs_of_the_same_names(spark, odd):
    listed = sql_reports.sql_reports(spark, odd).collect()
    assert [(r.position, r.report) for r in sorted(listed)] == list(enumerate(NAMES, 1))
    store = feature_store(spark, odd)
    for r in listed:
        stored, job = store.read(sql_reports.REPORT_PREFIX + r.report), getattr(reports, r.report)(spark, odd)
        assert stored.dtypes == job.dtypes
        rows = rows_of_spark(job)
        assert_same_rows(rows_of_spark(stored), rows)
        counted = [k for k, (_, kind) in enumerate(job.dtypes) if kind == "bigint"]
        assert (r.rows, r.control_total) == (len(rows), sum(row[k] or 0 for row in rows for k in counted))


def test_semicolons_in_quotes_and_comments_separate_nothing():
    script = """
    -- a note; with a semicolon
    -- report: one
    SELECT ';' AS a, "it''s; \\"b\\";" AS b, 'it\\'s;' AS c /* ; -- */ FROM `x;y`;;
    -- report: two
    SELECT 1 -- the end; no more
    ;
    -- nothing; follows
    """
    found = statements(script)
    assert list(found) == ["one", "two"] and found["one"].endswith("FROM `x;y`") and found["two"].startswith("-- report: two")


@pytest.mark.parametrize("script", ["SELECT 1", "-- report: a\nSELECT 1; -- report: a\nSELECT 2", "-- report: a\n-- report: b\nSELECT 1"])
def test_every_statement_needs_a_name_of_its_own(script):
    with pytest.raises(ScriptError, match="report: name"):
        statements(script)


def test_a_failing_statement_stores_no_result(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    tables = {"visits": spark.range(3)}
    spark.range(7).createOrReplaceTempView("visits")
    good = "-- report: n\nSELECT count(*) AS n, 'a;b' AS t FROM visits"
    [row] = run_reports(spark, store, tables, good).collect()
    assert tuple(row) == (1, "n", 1, 3) and spark.table("visits").count() == 7
    before = store.current_path("sql_reports/n")
    with pytest.raises(ScriptError, match="report m"):
        run_reports(spark, store, tables, good + ";\n-- report: m\nSELECT missing FROM visits")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_reports(spark, store, tables, good + ";\n-- report: m\nSELECT 1 / (id - id) FROM visits")
    assert store.current_path("sql_reports/n") == before
    assert run_reports(spark, store, tables, "-- nothing").count() == 0
    spark.catalog.dropTempView("visits")
