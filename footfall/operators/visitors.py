"""Who visits what, and who comes back.

Both operators first reduce visits to what each visitor did, with partial
aggregation, so an account with very many visits never meets a single task as raw
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.reports import LATEST_VISITS_CTE


def landmark_affinity(visits: DataFrame) -> DataFrame:
    """Common visitors of every two landmarks of a city: both orders of each pair that has any.

    ``share`` is the part of ``landmark_id``'s visitors who also visited
    ``other_landmark_id``, and ``lift`` compares it with the part of all the
    city's visitors who did. Visits without a user, city or landmark don't count.

    Visitors with the same landmarks are counted together before pairs are made,
    so the number of pairs depends on the different combinations, not on visitors.
    """
    known = visits.where("user_id is not null and city is not null and landmark_id is not null")
    visited = known.groupBy("city", "user_id").agg(F.array_sort(F.collect_set("landmark_id")).alias("landmarks"))
    combined = visited.groupBy("city", "landmarks").agg(F.count("*").alias("users"))
    # each landmark with itself and all that follow it
    first = combined.select("city", "users", "landmarks", F.posexplode("landmarks").alias("at", "a"))
    both = first.select("city", "users", "a", F.explode(F.expr("slice(landmarks, at + 1, size(landmarks))")).alias("b"))
    common = both.groupBy("city", "a", "b").agg(F.sum("users").alias("common_visitors"))
    own = common.where("a = b")
    in_city = combined.groupBy("city").agg(F.sum("users").alias("in_city"))
    pairs = common.where("a != b").select("city", F.explode(F.expr("array(struct(a as landmark_id, b as other_landmark_id), struct(b as landmark_id, a as other_landmark_id))")).alias("p"), "common_visitors")
    rows = (
        pairs.select("city", "p.*", "common_visitors")
        .join(own.select("city", F.col("a").alias("landmark_id"), F.col("common_visitors").alias("visitors")), ["city", "landmark_id"])
        .join(own.select("city", F.col("a").alias("other_landmark_id"), F.col("common_visitors").alias("others")), ["city", "other_landmark_id"])
        .join(in_city, "city")
    )
    share = F.col("common_visitors") / F.col("visitors")
    return rows.select("city", "landmark_id", "other_landmark_id", "common_visitors", share.alias("share"), (share / (F.col("others") / F.col("in_city"))).alias("lift"))


LANDMARK_AFFINITY_SQL = f"""
WITH {LATEST_VISITS_CTE},
seen AS (
  SELECT DISTINCT city, landmark_id, user_id FROM latest_visits
  WHERE user_id IS NOT NULL AND city IS NOT NULL AND landmark_id IS NOT NULL
),
visitors AS (SELECT city, landmark_id, count(*) AS n FROM seen GROUP BY 1, 2),
in_city AS (SELECT city, count(DISTINCT user_id) AS n FROM seen GROUP BY 1),
pairs AS (
  SELECT a.city, a.landmark_id, b.landmark_id AS other_landmark_id, count(*)::BIGINT AS common_visitors
  FROM seen a JOIN seen b ON a.city = b.city AND a.user_id = b.user_id AND a.landmark_id <> b.landmark_id
  GROUP BY 1, 2, 3
)
SELECT p.city, p.landmark_id, p.other_landmark_id, p.common_visitors,
       p.common_visitors / v.n AS share, p.common_visitors / v.n / (o.n / c.n) AS lift
FROM pairs p
JOIN visitors v ON p.city = v.city AND p.landmark_id = v.landmark_id
JOIN visitors o ON p.city = o.city AND p.other_landmark_id = o.landmark_id
JOIN in_city c ON p.city = c.city
"""


def visitor_retention(visits: DataFrame) -> DataFrame:
    """How many visitors of a cohort are active in each later month.

    A cohort shares the month and the referral source of the first visit. Visits
    without a user or a time don't count. Months without an active visitor have
    no row.
    """
    known = visits.where("user_id is not null and visit_timestamp is not null")
    first = F.min(F.struct("visit_timestamp", "visit_id", "referral_source")).alias("first")
    users = known.groupBy("user_id").agg(first, F.collect_set(F.trunc(F.to_date("visit_timestamp"), "month")).alias("months"))
    cohort_month = F.trunc(F.to_date("first.visit_timestamp"), "month").alias("cohort_month")
    active = users.select(cohort_month, F.col("first.referral_source").alias("first_source"), F.explode("months").alias("month"))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    counted = active.groupBy("cohort_month", "first_source", since.alias("months_since")).agg(F.count("*").alias("active_users"))
    # everyone is active in the month of the first visit
    cohort_users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month", "first_source"))
    rows = counted.withColumn("cohort_users", cohort_users)
    return rows.select("cohort_month", "first_source", "months_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


VISITOR_RETENTION_SQL = f"""
WITH {LATEST_VISITS_CTE},
known AS (SELECT * FROM latest_visits WHERE user_id IS NOT NULL AND visit_timestamp IS NOT NULL),
firsts AS (
  SELECT user_id, date_trunc('month', visit_timestamp)::DATE AS cohort_month, referral_source AS first_source
  FROM known QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visit_timestamp, visit_id) = 1
),
sizes AS (SELECT cohort_month, first_source, count(*) AS n FROM firsts GROUP BY 1, 2),
active AS (
  SELECT f.cohort_month, f.first_source,
         date_diff('month', f.cohort_month, date_trunc('month', k.visit_timestamp)::DATE)::INTEGER AS months_since,
         count(DISTINCT k.user_id)::BIGINT AS active_users
  FROM known k JOIN firsts f USING (user_id) GROUP BY 1, 2, 3
)
SELECT a.cohort_month, a.first_source, a.months_since, s.n::BIGINT AS cohort_users, a.active_users,
       a.active_users / s.n AS retention
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month AND a.first_source IS NOT DISTINCT FROM s.first_source
"""
