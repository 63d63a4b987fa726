-- Bursts of reviews per business, each figure counted from the reviews themselves.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT business_id, CAST(created_at AS DATE) AS day, stars FROM cur
), d AS (
  SELECT a.business_id, a.day,
         count(*) FILTER (b.day > a.day - 7) AS week_count,
         count(*) FILTER (b.day <= a.day - 7 AND b.day > a.day - 91) / 12 AS usual
  FROM (SELECT DISTINCT business_id, day FROM r) a
  JOIN r b ON a.business_id = b.business_id AND b.day <= a.day
  GROUP BY ALL
), hot AS (
  SELECT business_id, day,
         coalesce(day - lag(day) OVER (PARTITION BY business_id ORDER BY day) > 7, true) AS opens
  FROM d WHERE week_count >= 5 AND week_count > 3 * usual
), chained AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY business_id ORDER BY day) AS burst FROM hot
), b AS (
  SELECT business_id, min(day) AS first_day, max(day) AS last_day FROM chained GROUP BY business_id, burst
)
SELECT b.business_id, first_day, last_day,
       count(*) FILTER (r.day >= first_day - 6) AS review_count,
       avg(stars) FILTER (r.day >= first_day - 6) AS avg_rating,
       avg(stars) FILTER (r.day < first_day - 6) AS earlier_avg
FROM b JOIN r ON r.business_id = b.business_id AND r.day <= last_day
GROUP BY ALL
