-- Per category: businesses, applied reviews, mean, sample std-dev, min and max stars.
WITH cats AS (
  SELECT DISTINCT business_id,
         regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS category
  FROM (SELECT business_id,
               unnest(string_split(CASE WHEN length(categories_raw) > 6
                                        THEN substr(categories_raw, 6, length(categories_raw) - 6)
                                        ELSE '' END, ',')) AS c
        FROM businesses WHERE categories_raw IS NOT NULL)
)
SELECT c.category, count(DISTINCT r.business_id) AS business_count, count(*) AS review_count,
       avg(r.stars) AS avg_rating, stddev_samp(r.stars) AS stddev_rating, min(r.stars) AS min_rating,
       max(r.stars) AS max_rating
FROM reviews r JOIN cats c ON r.business_id = c.business_id
WHERE r.stars IS NOT NULL GROUP BY c.category
