-- Current reviews per UTC day with mean stars and the seven-day rolling count.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS review_count, avg(stars) AS avg_rating FROM cur GROUP BY 1
)
SELECT day, review_count, avg_rating,
       CAST(sum(review_count) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_7d_count
FROM d
