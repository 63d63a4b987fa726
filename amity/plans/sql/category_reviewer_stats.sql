-- Per category (split on ',' and stripped): distinct (user, stars), distinct users, lowest stars.
WITH cats AS (
  SELECT DISTINCT business_id, regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS category
  FROM (SELECT business_id,
               unnest(string_split(CASE WHEN length(categories_raw) > 6
                                        THEN substr(categories_raw, 6, length(categories_raw) - 6)
                                        ELSE '' END, ',')) AS c
        FROM businesses WHERE categories_raw IS NOT NULL)
)
SELECT c.category,
       CAST(count(DISTINCT (r.user_id, r.stars)) AS BIGINT) AS distinct_user_ratings,
       CAST(count(DISTINCT r.user_id) AS BIGINT) AS unique_reviewers,
       min(r.stars) AS lowest_rating
FROM reviews r JOIN cats c ON r.business_id = c.business_id
WHERE r.stars IS NOT NULL
GROUP BY c.category
