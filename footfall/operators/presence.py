"""Where visitors are: trips from city to city, and how many people meet at a landmark.

Both operators order visits within single days only. What they carry from day to
day is one row per visitor and day, so a visitor or a landmark with very many
visits is spread over as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.reports import LATEST_VISITS_CTE

#: Sessions outside these lengths in seconds are measuring errors.
SESSION_SECONDS = (300, 18_000)
#: Larger or smaller parties than these count as one person.
PARTY_SIZES = (1, 6)


def visitor_trips(visits: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Each visitor's visits grouped into trips, numbered from 1.

    A trip ends when the visitor is seen in another city, or not at all for more
    than ``max_gap_days`` days. ``next_city`` is where the following trip goes,
    null for the last. Visits without a user, city or time don't count; visits
    at the same time are taken in the order of their ``visit_id``.
    """
    known = visits.where("user_id is not null and city is not null and visit_timestamp is not null")
    known = known.select("user_id", F.to_date("visit_timestamp").alias("day"), F.struct("visit_timestamp", "visit_id").alias("at"), "city", "landmark_id")
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    moved = F.coalesce((F.col("city") != F.lag("city").over(in_day)).cast("long"), F.lit(0))
    placed = known.withColumn("moved", moved).withColumn("moves", F.sum("moved").over(in_day))

    days = placed.groupBy("user_id", "day").agg(F.min_by("city", "at").alias("first"), F.max_by("city", "at").alias("last"), F.sum("moved").alias("moved"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    same_trip = (F.col("first") == F.lag("last").over(by_day)) & (F.date_diff("day", F.lag("day").over(by_day)) <= max_gap_days)
    days = days.withColumn("starts", F.when(same_trip, 0).otherwise(1))
    trip_at_dawn = F.sum(F.col("starts") + F.col("moved")).over(by_day) - F.col("moved")
    days = days.select("user_id", "day", trip_at_dawn.alias("trip_at_dawn"))

    trips = (
        placed.join(days, ["user_id", "day"])
        .groupBy("user_id", (F.col("trip_at_dawn") + F.col("moves")).alias("trip"), "city")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("visits"), F.count_distinct("landmark_id").alias("landmarks"))
    )
    following = trips.select("user_id", (F.col("trip") - 1).alias("trip"), F.col("city").alias("next_city"))
    return trips.join(following, ["user_id", "trip"], "left")


VISITOR_TRIPS_SQL = f"""
WITH {LATEST_VISITS_CTE},
known AS (
  SELECT *, visit_timestamp::DATE AS day,
         lag(city) OVER w AS city_before, lag(visit_timestamp::DATE) OVER w AS day_before
  FROM latest_visits WHERE user_id IS NOT NULL AND city IS NOT NULL AND visit_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY visit_timestamp, visit_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN city = city_before AND day - day_before <= 3 THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY visit_timestamp, visit_id)::BIGINT AS trip
  FROM known
)
SELECT user_id, trip, city, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS visits,
       count(DISTINCT landmark_id)::BIGINT AS landmarks,
       lead(city) OVER (PARTITION BY user_id ORDER BY trip) AS next_city
FROM numbered GROUP BY user_id, trip, city
"""


def landmark_crowding(visits: DataFrame) -> DataFrame:
    """The most people at each landmark at once, per day, and the earliest moment when they were.

    A visit brings its party from its time until its session ends, that moment
    excluded. Visits past midnight count on both days. Visits without a city,
    landmark or time, or with an impossible session length, are left out.

    Arrivals and departures are first added up per moment, so no day of a
    landmark has more rows in a task than it has moments.
    """
    shortest, longest = SESSION_SECONDS
    valid = visits.where("city is not null and landmark_id is not null and visit_timestamp is not null").where(F.col("session_duration_sec").between(shortest, longest))
    people = F.when(F.col("party_size").between(*PARTY_SIZES), F.col("party_size")).otherwise(1).cast("long")
    stays = valid.select("city", "landmark_id", people.alias("people"), F.col("visit_timestamp").alias("start"), F.expr("visit_timestamp + make_dt_interval(0, 0, 0, session_duration_sec)").alias("end"))
    # the last day is that of the last moment before the end
    days = F.expr("sequence(to_date(start), to_date(end - interval 1 microsecond))")
    stays = stays.withColumn("date", F.explode(days))
    midnight, next_midnight = F.col("date").cast("timestamp_ntz"), F.date_add("date", 1).cast("timestamp_ntz")
    comes = F.struct(F.greatest("start", midnight).alias("moment"), F.col("people").alias("change"))
    leaves = F.struct(F.col("end").alias("moment"), (-F.col("people")).alias("change"))
    changes = F.when(F.col("end") < next_midnight, F.array(comes, leaves)).otherwise(F.array(comes))
    place = ["city", "landmark_id", "date"]
    moments = stays.select(*place, F.explode(changes).alias("c")).groupBy(*place, "c.moment").agg(F.sum("c.change").alias("change"))
    present = moments.withColumn("people", F.sum("change").over(Window.partitionBy(*place).orderBy("moment")))
    busiest = present.withColumn("peak_people", F.max("people").over(Window.partitionBy(*place))).where("people = peak_people")
    return busiest.groupBy(*place, "peak_people").agg(F.min("moment").alias("peak_start"))


LANDMARK_CROWDING_SQL = f"""
WITH {LATEST_VISITS_CTE},
stays AS (
  SELECT city, landmark_id, CASE WHEN party_size BETWEEN 1 AND 6 THEN party_size ELSE 1 END AS people,
         visit_timestamp AS begins, visit_timestamp + to_seconds(session_duration_sec) AS ends
  FROM latest_visits
  WHERE city IS NOT NULL AND landmark_id IS NOT NULL AND visit_timestamp IS NOT NULL
    AND session_duration_sec BETWEEN 300 AND 18000
),
parts AS (
  SELECT city, landmark_id, people, begins::DATE AS date, begins, ends FROM stays
  UNION ALL
  SELECT city, landmark_id, people, ends::DATE, ends::DATE::TIMESTAMP, ends FROM stays
  WHERE ends::DATE > begins::DATE AND ends > ends::DATE::TIMESTAMP
),
moments AS (
  SELECT a.city, a.landmark_id, a.date, a.begins, sum(b.people)::BIGINT AS people
  FROM (SELECT DISTINCT city, landmark_id, date, begins FROM parts) a
  JOIN parts b ON a.city = b.city AND a.landmark_id = b.landmark_id AND a.date = b.date
              AND b.begins <= a.begins AND a.begins < b.ends
  GROUP BY ALL
)
SELECT city, landmark_id, date, people AS peak_people, begins AS peak_start FROM moments
QUALIFY row_number() OVER (PARTITION BY city, landmark_id, date ORDER BY people DESC, begins) = 1
"""
