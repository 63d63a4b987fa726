-- Current rated reviews of businesses in Pittsburgh, per known reviewer id.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), place AS (
  SELECT DISTINCT business_id FROM businesses WHERE contains(full_address, 'Pittsburgh')
), per_user AS (
  SELECT user_id, count(*) AS review_count, avg(stars) AS avg_rating
  FROM cur WHERE stars IS NOT NULL AND business_id IN (SELECT business_id FROM place) GROUP BY user_id
), names AS (SELECT user_id, min(name) AS name FROM reviewers GROUP BY user_id)
SELECT p.user_id, n.name, p.review_count, p.avg_rating FROM per_user p JOIN names n ON p.user_id = n.user_id
