-- The ten most similar businesses of each business, from all pairs with a common reviewer.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT DISTINCT business_id, user_id FROM cur
), n AS (
  SELECT business_id, count(*) AS n FROM m GROUP BY 1
), p AS (
  SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared
  FROM m a JOIN m b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL
), j AS (
  SELECT p.*, shared / (a.n + b.n - shared) AS jaccard
  FROM p JOIN n a USING (business_id) JOIN n b ON b.business_id = similar_id
)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY jaccard DESC, similar_id) AS INT) AS rank,
       similar_id, shared AS shared_reviewers, jaccard
FROM j QUALIFY rank <= 10
