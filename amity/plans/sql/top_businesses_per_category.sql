-- The three best-rated businesses of every category (all rated review rows count).
WITH cats AS (
  SELECT DISTINCT business_id,
         regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS category
  FROM (SELECT business_id,
               unnest(string_split(CASE WHEN length(categories_raw) > 6
                                        THEN substr(categories_raw, 6, length(categories_raw) - 6)
                                        ELSE '' END, ',')) AS c
        FROM businesses WHERE categories_raw IS NOT NULL)
), ratings AS (
  SELECT business_id, count(*) AS review_count, avg(stars) AS avg_rating
  FROM reviews WHERE stars IS NOT NULL AND business_id IN (SELECT business_id FROM businesses)
  GROUP BY business_id
), ranked AS (
  SELECT c.category, r.business_id, r.avg_rating, r.review_count,
         row_number() OVER (PARTITION BY c.category ORDER BY r.avg_rating DESC, r.review_count DESC, r.business_id) AS rank
  FROM ratings r JOIN cats c ON r.business_id = c.business_id
)
SELECT category, CAST(rank AS INTEGER) AS rank, business_id, avg_rating, review_count FROM ranked WHERE rank <= 3
