-- Businesses carrying each pair of distinct categories.
WITH cats AS (
  SELECT DISTINCT business_id,
         regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS category
  FROM (SELECT business_id,
               unnest(string_split(CASE WHEN length(categories_raw) > 6
                                        THEN substr(categories_raw, 6, length(categories_raw) - 6)
                                        ELSE '' END, ',')) AS c
        FROM businesses WHERE categories_raw IS NOT NULL)
)
SELECT a.category AS category_a, b.category AS category_b, count(DISTINCT a.business_id) AS business_count
FROM cats a JOIN cats b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY a.category, b.category
