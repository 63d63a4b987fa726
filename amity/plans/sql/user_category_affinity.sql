-- Per reviewer and category: current rated reviews, mean stars, share of the reviewer's reviews.
WITH cats AS (
  SELECT DISTINCT business_id,
         regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS category
  FROM (SELECT business_id,
               unnest(string_split(CASE WHEN length(categories_raw) > 6
                                        THEN substr(categories_raw, 6, length(categories_raw) - 6)
                                        ELSE '' END, ',')) AS c
        FROM businesses WHERE categories_raw IS NOT NULL)
), cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), applied AS (
  SELECT r.user_id, c.category, r.stars FROM cur r JOIN cats c ON r.business_id = c.business_id WHERE r.stars IS NOT NULL
), tot AS (
  SELECT user_id, count(*) AS n FROM cur
  WHERE stars IS NOT NULL AND business_id IN (SELECT business_id FROM cats) GROUP BY user_id
)
SELECT a.user_id, a.category, count(*) AS review_count, avg(a.stars) AS avg_rating, count(*) / any_value(t.n) AS share_of_user
FROM applied a JOIN tot t ON a.user_id = t.user_id GROUP BY a.user_id, a.category
