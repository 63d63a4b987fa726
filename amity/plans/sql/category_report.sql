-- Category report: category padded to 40, distinct (user, stars) count padded to 35, lowest stars.
WITH cats AS (
  SELECT DISTINCT business_id,
         regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS category
  FROM (SELECT business_id,
               unnest(string_split(CASE WHEN length(categories_raw) > 6
                                        THEN substr(categories_raw, 6, length(categories_raw) - 6)
                                        ELSE '' END, ',')) AS c
        FROM businesses WHERE categories_raw IS NOT NULL)
), stats AS (
  SELECT c.category, count(DISTINCT (r.user_id, r.stars)) AS n, min(r.stars) AS lo
  FROM reviews r JOIN cats c ON r.business_id = c.business_id WHERE r.stars IS NOT NULL GROUP BY c.category
)
SELECT CAST(1 AS BIGINT) AS line_no,
       'Category' || repeat(' ', 32) || 'No.of_Unique_Reviewers' || repeat(' ', 13) || 'Lowest_Rating' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY category),
       category || repeat(' ', greatest(0, 40 - length(category)))
       || CAST(n AS VARCHAR) || repeat(' ', greatest(0, 35 - length(CAST(n AS VARCHAR)))) || CAST(lo AS VARCHAR)
FROM stats
