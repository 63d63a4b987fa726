-- Per business and UTC month written: current reviews and mean stars.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
SELECT business_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS review_count,
       avg(stars) AS avg_rating
FROM cur GROUP BY ALL
