"""Data profiles and data-quality checks of the raw and derived tables.

Checks are computed as aggregates on the executors; each check is a one-row
DataFrame and the checks are unioned, so no data passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.dates import day_of, week_start
from footfall.functions.joins import broadcast_if_small
from footfall.operators.cleaning import FLATTEN_CATALOG_SQL
from footfall.operators.reports import LATEST_VISITS_CTE
from footfall.operators.weekly import COUNT, FEATURE_ROWS_CTES, series_window
from footfall.schemas import FEATURE_COLUMNS, VISITS, WEEK_KEY

# --------------------------------------------------------------------------
# Table shapes


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and top-level column count of each table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPES_SQL = """
SELECT 'visits' AS "table", count(*)::BIGINT AS rows, 12 AS columns FROM visits
UNION ALL SELECT 'city_catalog', count(*), 4 FROM city_catalog
UNION ALL SELECT 'weather_daily', count(*), 5 FROM weather_daily
UNION ALL SELECT 'city_events', count(*), 5 FROM city_events
UNION ALL SELECT 'holidays', count(*), 2 FROM holidays
UNION ALL SELECT 'forecast_requests', count(*), 5 FROM forecast_requests
"""

# --------------------------------------------------------------------------
# Daily visit profile


def daily_counts(visits: DataFrame) -> DataFrame:
    """Visits per (city, calendar day); NULL city or timestamp left out."""
    return (
        visits.filter(F.col("city").isNotNull() & F.col("visit_timestamp").isNotNull())
        .groupBy("city", day_of("visit_timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _profile(daily: DataFrame, quartiles: Column) -> DataFrame:
    n = F.col("n")
    return daily.groupBy("city").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(n).alias("mean"),
        F.stddev_samp(n).alias("std"),
        F.min(n).cast("double").alias("min"),
        quartiles.alias("q"),
        F.max(n).cast("double").alias("max"),
    ).select(
        "city",
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
        "max",
    )


def daily_visit_profile(visits: DataFrame) -> DataFrame:
    """Per city: count, mean, sample std, min, interpolated quartiles, max of daily counts.

    The exact percentile keeps one value per day of the city, a bound set by
    the calendar rather than by the number of visits.
    """
    return _profile(daily_counts(visits), F.percentile(F.col("n"), [0.25, 0.5, 0.75]))


def daily_visit_profile_approx(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`daily_visit_profile`, with quartiles from a bounded-memory sketch."""
    return _profile(
        daily_counts(visits),
        F.percentile_approx(F.col("n"), [0.25, 0.5, 0.75], accuracy),
    )


DAILY_VISIT_PROFILE_SQL = f"""WITH {LATEST_VISITS_CTE},
daily AS (
  SELECT city, visit_timestamp::DATE AS d, count(*) AS n FROM latest_visits
  WHERE city IS NOT NULL AND visit_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT city, count(*)::BIGINT AS count, avg(n) AS mean, stddev_samp(n) AS std,
       min(n)::DOUBLE AS min, quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50,
       quantile_cont(n, 0.75) AS q75, max(n)::DOUBLE AS max
FROM daily GROUP BY city
"""

# --------------------------------------------------------------------------
# Referral share


def referral_share(visits: DataFrame) -> DataFrame:
    """Share of each non-null referral source, rounded half-even to 3 places."""
    known = visits.filter(F.col("referral_source").isNotNull())
    counts = known.groupBy("referral_source").agg(F.count(F.lit(1)).alias("n"))
    # the total comes from one row per source, so visits are read once
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "referral_source",
        F.bround(F.col("n").cast("double") / total, 3).alias("proportion"),
    ).orderBy(F.col("proportion").desc(), "referral_source")


# Half-even rounding of the exact ratio with integer arithmetic.
REFERRAL_SHARE_SQL = f"""WITH {LATEST_VISITS_CTE},
c AS (SELECT referral_source, count(*) AS n FROM latest_visits
      WHERE referral_source IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c),
q AS (SELECT referral_source, (n * 1000) // total AS q, (n * 1000) % total AS r, total FROM c, t)
SELECT referral_source,
       (CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN q + 1 ELSE q END)::DOUBLE
         / 1000 AS proportion
FROM q ORDER BY proportion DESC, referral_source
"""

# --------------------------------------------------------------------------
# Quality checks


def _check(df: DataFrame, name: str, observed: Column, passed) -> DataFrame:
    """One-row check frame from an aggregate ``observed`` and a predicate on it."""
    return df.agg(observed.alias("_o")).select(
        F.lit(name).alias("check"),
        F.col("_o").cast("string").alias("observed"),
        F.coalesce(passed(F.col("_o")), F.lit(False)).alias("passed"),
    )


def _literal_check(spark: SparkSession, name: str, observed: int, passed: bool) -> DataFrame:
    return spark.createDataFrame(
        [(name, str(observed), passed)], "check string, observed string, passed boolean"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


SPAN_START = "2023-01-01 00:00:00"
SPAN_END = "2024-12-31 23:59:59"


def raw_quality_checks(
    visits: DataFrame, catalog: DataFrame, weather: DataFrame, events: DataFrame
) -> DataFrame:
    """Named checks of the raw tables as delivered, repeats included."""
    spark = visits.sparkSession
    absent = [f for f in VISITS.fields if f.name not in visits.columns]
    missing = len(absent)
    visits = visits.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})
    lo = F.lit(SPAN_START).cast("timestamp_ntz")
    hi = F.lit(SPAN_END).cast("timestamp_ntz")
    fmt = "yyyy-MM-dd HH:mm:ss"
    ts = F.col("visit_timestamp")
    stats = visits.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("city", "landmark_id").alias("series"),
        F.min(ts).alias("ts_min"),
        F.max(ts).alias("ts_max"),
    )

    def from_stats(name, value, passed):
        return stats.select(
            F.lit(name).alias("check"),
            value.cast("string").alias("observed"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )

    repeated_ids = visits.groupBy("visit_id").count().filter(F.col("count") > 1)
    repeated_days = weather.groupBy("city", "date").count().filter(F.col("count") > 1)
    entries = catalog.select("city", F.explode("landmarks").alias("lm")).filter(
        F.col("lm.landmark_id").isNotNull()
    )
    repeated_landmarks = (
        entries.groupBy("city", F.col("lm.landmark_id")).count().filter(F.col("count") > 1)
    )
    frames = [
        _literal_check(spark, "visits_columns", missing, missing == 0),
        from_stats("visits_rows", F.col("rows"), F.col("rows") > 0),
        from_stats("visits_cities", F.col("cities"), F.col("cities") > 0),
        from_stats("visits_series", F.col("series"), F.col("series") > 0),
        from_stats(
            "visits_timestamp_min",
            F.date_format("ts_min", fmt),
            (F.col("ts_min") >= lo) & (F.col("ts_min") <= hi),
        ),
        from_stats(
            "visits_timestamp_max",
            F.date_format("ts_max", fmt),
            (F.col("ts_max") >= lo) & (F.col("ts_max") <= hi),
        ),
        _check(repeated_ids, "visits_repeated_ids", F.count(F.lit(1)), lambda o: o == 0),
        _check(repeated_days, "weather_repeated_days", F.count(F.lit(1)), lambda o: o == 0),
        _check(events, "events_rows", F.count(F.lit(1)), lambda o: o > 0),
        _check(
            repeated_landmarks, "catalog_repeated_landmarks", F.count(F.lit(1)), lambda o: o == 0
        ),
    ]
    return _union(frames)


RAW_QUALITY_CHECKS_SQL = f"""
WITH s AS (
  SELECT count(*) AS rows, count(DISTINCT city) AS cities,
         count(DISTINCT CASE WHEN city IS NOT NULL AND landmark_id IS NOT NULL
                             THEN (city, landmark_id) END) AS series,
         min(visit_timestamp) AS lo, max(visit_timestamp) AS hi
  FROM visits
),
ids AS (SELECT count(*) AS n FROM (SELECT visit_id FROM visits GROUP BY 1 HAVING count(*) > 1)),
days AS (SELECT count(*) AS n FROM (SELECT city, date FROM weather_daily GROUP BY 1, 2 HAVING count(*) > 1)),
ev AS (SELECT count(*) AS n FROM city_events),
cat AS (
  SELECT count(*) AS n FROM (
    SELECT city, u.lm.landmark_id FROM city_catalog c, UNNEST(c.landmarks) AS u(lm)
    WHERE u.lm.landmark_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
)
SELECT 'visits_columns' AS "check", '0' AS observed, true AS passed
UNION ALL SELECT 'visits_rows', rows::VARCHAR, rows > 0 FROM s
UNION ALL SELECT 'visits_cities', cities::VARCHAR, cities > 0 FROM s
UNION ALL SELECT 'visits_series', series::VARCHAR, series > 0 FROM s
UNION ALL SELECT 'visits_timestamp_min', strftime(lo, '%Y-%m-%d %H:%M:%S'),
  coalesce(lo BETWEEN TIMESTAMP '{SPAN_START}' AND TIMESTAMP '{SPAN_END}', false) FROM s
UNION ALL SELECT 'visits_timestamp_max', strftime(hi, '%Y-%m-%d %H:%M:%S'),
  coalesce(hi BETWEEN TIMESTAMP '{SPAN_START}' AND TIMESTAMP '{SPAN_END}', false) FROM s
UNION ALL SELECT 'visits_repeated_ids', n::VARCHAR, n = 0 FROM ids
UNION ALL SELECT 'weather_repeated_days', n::VARCHAR, n = 0 FROM days
UNION ALL SELECT 'events_rows', n::VARCHAR, n > 0 FROM ev
UNION ALL SELECT 'catalog_repeated_landmarks', n::VARCHAR, n = 0 FROM cat
"""


def feature_quality_checks(features: DataFrame, weekly: DataFrame) -> DataFrame:
    """Named checks of the weekly feature table; each passes when its count is 0.

    ``weekly`` is the weekly visits table the features were built from; the
    lag check recomputes each series' previous observed count from it.
    """
    spark = features.sparkSession
    names = [name for name, _ in FEATURE_COLUMNS]
    missing = sum(1 for n in names if n not in features.columns)
    ws_type = features.schema["week_start"].dataType if "week_start" in features.columns else None
    not_date = 0 if isinstance(ws_type, T.DateType) else 1
    prev = weekly.select(
        *WEEK_KEY, F.lag(COUNT, 1).over(series_window()).cast("double").alias("_prev")
    )
    lag = F.col("visits_last_week")
    mismatch = (
        F.when(lag.isNull() & F.col("_prev").isNull(), F.lit(False))
        .when(lag.isNull() | F.col("_prev").isNull(), F.lit(True))
        .otherwise(F.abs(lag - F.col("_prev")) > 1e-6)
    )
    checked = features.join(prev, WEEK_KEY, "left")

    def zero(o):
        return o == 0

    frames = [
        _literal_check(spark, "missing_columns", missing, missing == 0),
        _check(features, "null_label", F.count_if(F.col("next_week_visit_count").isNull()), zero),
        _check(features, "null_lag", F.count_if(lag.isNull()), zero),
        _check(features, "negative_std", F.count_if(F.col("rolling_std_4w") < 0), zero),
        _check(checked, "lag_mismatch", F.count_if(mismatch), zero),
        _literal_check(spark, "week_start_not_date", not_date, not_date == 0),
    ]
    return _union(frames)


FEATURE_QUALITY_CHECKS_SQL = f"""WITH {FEATURE_ROWS_CTES},
prev AS (
  SELECT city, landmark_id, week_start,
         lag(current_week_visit_count) OVER (PARTITION BY city, landmark_id ORDER BY week_start) AS p
  FROM weekly
),
c AS (
  SELECT count(*) FILTER (WHERE next_week_visit_count IS NULL) AS null_label,
         count(*) FILTER (WHERE visits_last_week IS NULL) AS null_lag,
         count(*) FILTER (WHERE rolling_std_4w < 0) AS negative_std
  FROM features
),
m AS (
  SELECT count(*) FILTER (WHERE NOT coalesce(abs(f.visits_last_week - p.p) <= 1e-6,
                                             f.visits_last_week IS NULL AND p.p IS NULL)) AS n
  FROM features f LEFT JOIN prev p
    ON f.city = p.city AND f.landmark_id = p.landmark_id AND f.week_start = p.week_start
)
SELECT 'missing_columns' AS "check", '0' AS observed, true AS passed
UNION ALL SELECT 'null_label', null_label::VARCHAR, null_label = 0 FROM c
UNION ALL SELECT 'null_lag', null_lag::VARCHAR, null_lag = 0 FROM c
UNION ALL SELECT 'negative_std', negative_std::VARCHAR, negative_std = 0 FROM c
UNION ALL SELECT 'lag_mismatch', n::VARCHAR, n = 0 FROM m
UNION ALL SELECT 'week_start_not_date', '0', true
"""


# --------------------------------------------------------------------------
# Quarantine and orphans

SPAN_FROM = "2023-01-01"
SPAN_UNTIL = "2025-01-01"


def quarantine_reason(
    visits: DataFrame, landmarks: DataFrame, span_from: str = SPAN_FROM, span_until: str = SPAN_UNTIL
) -> DataFrame:
    """Adds ``status`` and ``reason`` (the first broken rule) to deduplicated visits."""
    keys = broadcast_if_small(
        landmarks.select("city", "landmark_id").distinct().withColumn("_known", F.lit(True))
    )
    ts = F.col("visit_timestamp")
    party, dur = F.col("party_size"), F.col("session_duration_sec")
    reason = (
        F.when(F.col("city").isNull() | F.col("landmark_id").isNull() | ts.isNull(), "missing_key")
        .when(
            (ts < F.lit(span_from).cast("timestamp_ntz"))
            | (ts >= F.lit(span_until).cast("timestamp_ntz")),
            "out_of_span",
        )
        .when(party.isNotNull() & ~party.between(1, 6), "bad_party_size")
        .when(dur.isNotNull() & ~dur.between(300, 18_000), "bad_duration")
        .when(F.col("_known").isNull(), "unknown_landmark")
    )
    return (
        visits.join(keys, ["city", "landmark_id"], "left")
        .withColumn("reason", reason)
        .withColumn(
            "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
        )
        .drop("_known")
    )


def visits_quarantine(visits: DataFrame, landmarks: DataFrame) -> DataFrame:
    return quarantine_reason(visits, landmarks).select("visit_id", "status", "reason")


VISITS_QUARANTINE_SQL = f"""WITH {LATEST_VISITS_CTE},
catalog AS ({FLATTEN_CATALOG_SQL})
SELECT v.visit_id,
       CASE WHEN r IS NULL THEN 'valid' ELSE 'quarantined' END AS status, r AS reason
FROM (
  SELECT v.visit_id,
    CASE WHEN v.city IS NULL OR v.landmark_id IS NULL OR v.visit_timestamp IS NULL THEN 'missing_key'
         WHEN v.visit_timestamp < TIMESTAMP '2023-01-01' OR v.visit_timestamp >= TIMESTAMP '2025-01-01'
           THEN 'out_of_span'
         WHEN v.party_size IS NOT NULL AND v.party_size NOT BETWEEN 1 AND 6 THEN 'bad_party_size'
         WHEN v.session_duration_sec IS NOT NULL AND v.session_duration_sec NOT BETWEEN 300 AND 18000
           THEN 'bad_duration'
         WHEN m.landmark_id IS NULL THEN 'unknown_landmark'
    END AS r
  FROM latest_visits v
  LEFT JOIN catalog m ON v.city = m.city AND v.landmark_id = m.landmark_id
) v
"""


def orphan_landmarks(visits: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Series only in visits (``no_metadata``) or only in the catalogue (``no_visits``)."""
    seen = (
        visits.filter(F.col("city").isNotNull() & F.col("landmark_id").isNotNull())
        .groupBy("city", "landmark_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    known = landmarks.select("city", "landmark_id").distinct().withColumn("_known", F.lit(True))
    both = seen.join(known, ["city", "landmark_id"], "full")
    return both.filter(F.col("_n").isNull() | F.col("_known").isNull()).select(
        "city",
        "landmark_id",
        F.when(F.col("_known").isNull(), "no_metadata").otherwise("no_visits").alias("side"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("visits"),
    )


ORPHAN_LANDMARKS_SQL = f"""WITH {LATEST_VISITS_CTE},
catalog AS ({FLATTEN_CATALOG_SQL}),
seen AS (SELECT city, landmark_id, count(*) AS n FROM latest_visits
         WHERE city IS NOT NULL AND landmark_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.city, c.city) AS city, coalesce(s.landmark_id, c.landmark_id) AS landmark_id,
       CASE WHEN c.city IS NULL THEN 'no_metadata' ELSE 'no_visits' END AS side,
       coalesce(s.n, 0)::BIGINT AS visits
FROM seen s FULL JOIN catalog c ON s.city = c.city AND s.landmark_id = c.landmark_id
WHERE s.city IS NULL OR c.city IS NULL
"""

# --------------------------------------------------------------------------
# Lateness, unique visitors, preview, returning visits


def late_arrivals(visits: DataFrame, late_after_sec: int = 86_400) -> DataFrame:
    """Per (city, week): visits, late visits, late share and the largest delay in seconds.

    ``visits`` are the raw deliveries: a visit arrives with its first
    delivery and is placed by its latest version. Both come from one grouped
    aggregate per visit_id, which combines partially before the shuffle, so
    even a visit_id delivered very many times never gathers in one task.
    """
    latest = F.max_by(F.struct("city", "visit_timestamp"), "received_at")
    per_visit = (
        visits.groupBy("visit_id")
        .agg(F.min("received_at").alias("arrival"), latest.alias("_v"))
        .select("arrival", F.col("_v.city").alias("city"), F.col("_v.visit_timestamp").alias("visit_timestamp"))
        .filter(F.col("city").isNotNull() & F.col("visit_timestamp").isNotNull())
        # a difference of zone-less times, so that no session time zone shifts it
        .withColumn("delay", F.expr("CAST(CAST(arrival - visit_timestamp AS INTERVAL SECOND) AS BIGINT)"))
    )
    return (
        per_visit.groupBy("city", week_start("visit_timestamp").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("delay") > late_after_sec).alias("late_visits"),
            F.max("delay").alias("max_delay_sec"),
        )
        .select(
            "city",
            "week_start",
            "visits",
            "late_visits",
            (F.col("late_visits") / F.col("visits")).alias("late_share"),
            "max_delay_sec",
        )
    )


LATE_ARRIVALS_SQL = """
WITH per_visit AS (
  SELECT visit_id, city, visit_timestamp,
         min(received_at) OVER (PARTITION BY visit_id) AS arrival
  FROM visits
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) = 1
),
d AS (
  SELECT city, date_trunc('week', visit_timestamp)::DATE AS week_start,
         CASE WHEN epoch_us(arrival) >= epoch_us(visit_timestamp)
              THEN (epoch_us(arrival) - epoch_us(visit_timestamp)) // 1000000
              ELSE -((epoch_us(visit_timestamp) - epoch_us(arrival)) // 1000000) END AS delay
  FROM per_visit WHERE city IS NOT NULL AND visit_timestamp IS NOT NULL
)
SELECT city, week_start, count(*)::BIGINT AS visits,
       count(*) FILTER (WHERE delay > 86400)::BIGINT AS late_visits,
       (count(*) FILTER (WHERE delay > 86400))::DOUBLE / count(*) AS late_share,
       max(delay)::BIGINT AS max_delay_sec
FROM d GROUP BY 1, 2
"""


def weekly_unique_visitors_approx(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact weekly visit count and a HyperLogLog++ estimate of distinct visitors.

    The sketches merge on the map side, so a busy series never sends its raw
    user ids through the shuffle. The estimate is bounded by the number of
    identified visits, which it can never truly exceed.
    """
    ts = F.col("visit_timestamp")
    return (
        visits.filter(
            F.col("city").isNotNull() & F.col("landmark_id").isNotNull() & ts.isNotNull()
        )
        .groupBy("city", "landmark_id", week_start(ts).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count("user_id").alias("_identified"),
            F.approx_count_distinct("user_id", rsd).alias("_approx"),
        )
        .select(
            *WEEK_KEY,
            "visits",
            F.least(F.col("_approx"), F.col("_identified")).cast("bigint").alias("unique_visitors"),
        )
    )


def ordered_preview(visits: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` visits by timestamp (NULL last), ties by visit_id."""
    return visits.orderBy(F.col("visit_timestamp").asc_nulls_last(), F.col("visit_id")).limit(n)


ORDERED_PREVIEW_SQL = f"""WITH {LATEST_VISITS_CTE}
SELECT * FROM latest_visits ORDER BY visit_timestamp ASC NULLS LAST, visit_id LIMIT 5
"""


def returning_user_flag(visits: DataFrame) -> DataFrame:
    """Whether each visit is a later visit of its user, across all cities.

    A user's first visit (earliest timestamp, ties by visit_id) is found with
    a grouped minimum, which aggregates partially before the shuffle, and is
    matched back on visit_id. Neither step sends all visits of one heavy
    account to a single task.
    """
    v = visits.filter(F.col("user_id").isNotNull() & F.col("visit_timestamp").isNotNull()).select(
        "visit_id", "user_id", "visit_timestamp"
    )
    firsts = v.groupBy("user_id").agg(
        F.min(F.struct("visit_timestamp", "visit_id")).alias("_first")
    ).select(F.col("_first.visit_id").alias("visit_id"), F.lit(True).alias("_is_first"))
    return v.join(firsts, "visit_id", "left").select(
        "visit_id", "user_id", "visit_timestamp", F.col("_is_first").isNull().alias("is_returning")
    )


RETURNING_USER_FLAG_SQL = f"""WITH {LATEST_VISITS_CTE}
SELECT visit_id, user_id, visit_timestamp,
       row_number() OVER (PARTITION BY user_id ORDER BY visit_timestamp, visit_id) > 1 AS is_returning
FROM latest_visits WHERE user_id IS NOT NULL AND visit_timestamp IS NOT NULL
"""

