-- Monthly ratings per business from the versions known at month end, and from the final versions.
WITH v AS (
  SELECT DISTINCT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM reviews
), cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), f AS (
  SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM cur
), months AS (
  SELECT DISTINCT month, month + INTERVAL 1 MONTH AS month_end FROM v
), known AS (
  SELECT months.month AS at_month, v.* FROM months JOIN v ON v.loaded_at < month_end
  QUALIFY row_number() OVER (PARTITION BY months.month, review_id ORDER BY loaded_at DESC) = 1
), reported AS (
  SELECT business_id, month, count(*) AS n, avg(stars) AS mean FROM known WHERE month = at_month GROUP BY ALL
), final AS (
  SELECT f.business_id, f.month, count(*) AS n, avg(f.stars) AS mean,
         count(*) FILTER (k.review_id IS NULL) AS late,
         count(*) FILTER (k.review_id IS NOT NULL AND k.stars IS DISTINCT FROM f.stars) AS changed
  FROM f LEFT JOIN known k ON k.review_id = f.review_id AND k.at_month = f.month GROUP BY ALL
)
SELECT business_id, month, coalesce(r.n, 0) AS reported_count, r.mean AS reported_avg,
       coalesce(f.n, 0) AS final_count, f.mean AS final_avg,
       coalesce(late, 0) AS late_count, coalesce(changed, 0) AS changed_count
FROM reported r FULL JOIN final f USING (business_id, month)
