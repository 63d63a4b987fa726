-- Top ten known businesses by mean current stars among those with at least 20 rated reviews.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
SELECT business_id, count(*) AS review_count, avg(stars) AS avg_rating
FROM cur WHERE stars IS NOT NULL AND business_id IN (SELECT business_id FROM businesses)
GROUP BY business_id HAVING count(*) >= 20
ORDER BY avg_rating DESC, review_count DESC, business_id
LIMIT 10
