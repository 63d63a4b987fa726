-- Reviewers by the month of their first review, and how many of them wrote in each later month.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM cur
), c AS (
  SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m
), s AS (
  SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later, cohort_size,
       count(*) AS active_reviewers, count(*) / cohort_size AS retention
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
