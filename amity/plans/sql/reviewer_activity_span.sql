-- Per reviewer over current reviews: reviews, businesses, first and last time, active UTC days.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS business_count,
       min(created_at) AS first_review_at, max(created_at) AS last_review_at,
       count(DISTINCT CAST(created_at AS DATE)) AS active_days
FROM cur GROUP BY user_id
