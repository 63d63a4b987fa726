-- Per business and month: month mean and the mean over it and the two previous months.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT business_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n, sum(stars) AS s
  FROM cur WHERE stars IS NOT NULL GROUP BY ALL
)
SELECT a.business_id, a.month, a.n AS month_count, a.s / a.n AS month_avg,
       CAST(sum(b.n) AS BIGINT) AS rolling_count, sum(b.s) / sum(b.n) AS rolling_avg
FROM m a JOIN m b ON a.business_id = b.business_id AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.business_id, a.month, a.n, a.s
