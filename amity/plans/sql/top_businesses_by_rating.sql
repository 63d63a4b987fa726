-- Ten businesses with the highest mean stars (ties by id), with the least category list.
WITH means AS (
  SELECT business_id, avg(stars) AS avg_rating FROM reviews WHERE stars IS NOT NULL GROUP BY business_id
), one_list AS (
  SELECT business_id, min(categories_raw) AS raw FROM businesses GROUP BY business_id
)
SELECT m.business_id,
       CASE WHEN o.raw IS NULL THEN NULL
            ELSE string_split(CASE WHEN length(o.raw) > 6 THEN substr(o.raw, 6, length(o.raw) - 6) ELSE '' END, ', ')
       END AS categories,
       m.avg_rating
FROM means m JOIN one_list o ON m.business_id = o.business_id
ORDER BY m.avg_rating DESC, m.business_id
LIMIT 10
