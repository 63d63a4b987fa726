-- Per reviewer: mean stars and mean residual against the reviewed businesses' means.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), r AS (SELECT * FROM cur WHERE stars IS NOT NULL),
bm AS (SELECT business_id, avg(stars) AS m FROM r GROUP BY business_id)
SELECT r.user_id, count(*) AS review_count, avg(r.stars) AS avg_rating, avg(r.stars - bm.m) AS avg_residual
FROM r JOIN bm ON r.business_id = bm.business_id GROUP BY r.user_id
