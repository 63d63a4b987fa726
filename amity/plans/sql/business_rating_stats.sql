-- Per business id over current reviews: counts, reviewers, mean, population std-dev, extremes, span.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
SELECT business_id, count(*) AS review_count, count(stars) AS rated_count,
       count(DISTINCT user_id) AS reviewer_count, avg(stars) AS avg_rating, stddev_pop(stars) AS stddev_rating,
       min(stars) AS min_rating, max(stars) AS max_rating, min(created_at) AS first_review_at,
       max(created_at) AS last_review_at
FROM cur GROUP BY business_id
