-- Eight reports on visits, by landmark and city.
-- Tables: visits, landmark_meta, weather_daily, city_events.

-- report: top_landmarks
SELECT city, landmark_id, count(*) AS total_visits
FROM visits
GROUP BY city, landmark_id
ORDER BY total_visits DESC, city ASC NULLS FIRST, landmark_id ASC NULLS FIRST
LIMIT 20;

-- report: monthly_seasonality
SELECT city, month(visit_timestamp) AS month, count(*) AS monthly_visits
FROM visits
GROUP BY city, month(visit_timestamp)
ORDER BY city ASC NULLS FIRST, month ASC NULLS FIRST;

-- report: weekend_weekday_ratio
WITH counted AS (
  SELECT city,
         count_if(weekday(visit_timestamp) >= 5) AS weekend_visits,
         count_if(weekday(visit_timestamp) < 5) AS weekday_visits
  FROM visits
  GROUP BY city
)
SELECT city, weekend_visits, weekday_visits,
       round(try_divide(CAST(weekend_visits AS DOUBLE), weekday_visits), 4) AS weekend_weekday_ratio
FROM counted
ORDER BY weekend_weekday_ratio DESC NULLS LAST, city ASC NULLS FIRST;

-- report: price_vs_demand
WITH counted AS (
  SELECT city, landmark_id, count(visit_id) AS visits FROM visits GROUP BY city, landmark_id
)
SELECT m.city, m.landmark_id, m.ticket_price, m.popularity_base_score,
       coalesce(c.visits, 0L) AS visits_count
FROM landmark_meta m
LEFT JOIN counted c ON m.city = c.city AND m.landmark_id = c.landmark_id
ORDER BY city ASC NULLS FIRST, visits_count DESC, landmark_id ASC NULLS FIRST;

-- report: returning_user_impact
SELECT city, CAST(is_returning_user AS INT) AS is_returning_user, count(*) AS visits,
       round(avg(session_duration_sec), 2) AS avg_session_duration,
       round(avg(party_size), 2) AS avg_party_size
FROM visits
GROUP BY city, CAST(is_returning_user AS INT)
ORDER BY city ASC NULLS FIRST, is_returning_user DESC NULLS LAST;

-- report: referral_mix
SELECT city, date_format(visit_timestamp, 'yyyy-MM') AS ym, referral_source, count(*) AS visits
FROM visits
GROUP BY city, date_format(visit_timestamp, 'yyyy-MM'), referral_source
ORDER BY city ASC NULLS FIRST, ym ASC NULLS FIRST, visits DESC, referral_source ASC NULLS FIRST;

-- report: weekly_city_trend
SELECT city, trunc(to_date(visit_timestamp), 'week') AS week_start, count(*) AS weekly_visits
FROM visits
GROUP BY city, trunc(to_date(visit_timestamp), 'week')
ORDER BY city ASC NULLS FIRST, week_start ASC NULLS FIRST;

-- report: event_impact
WITH daily AS (
  SELECT city, to_date(visit_timestamp) AS date, count(*) AS visits
  FROM visits
  GROUP BY city, to_date(visit_timestamp)
),
event_days AS (
  SELECT city, date, 1 AS has_event, max(event_intensity) AS intensity FROM city_events GROUP BY city, date
)
SELECT d.city, coalesce(e.has_event, 0) AS has_event,
       round(avg(d.visits), 2) AS avg_daily_visits,
       round(avg(coalesce(e.intensity, 0)), 2) AS avg_event_intensity,
       count(*) AS days_count
FROM daily d
LEFT JOIN event_days e ON d.city = e.city AND d.date = e.date
GROUP BY d.city, coalesce(e.has_event, 0)
ORDER BY city ASC NULLS FIRST, has_event DESC;
