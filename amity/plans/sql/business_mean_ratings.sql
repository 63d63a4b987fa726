-- Rated review rows per business known to the business table.
SELECT business_id, count(*) AS review_count, avg(stars) AS avg_rating
FROM reviews
WHERE stars IS NOT NULL AND business_id IN (SELECT business_id FROM businesses)
GROUP BY business_id
