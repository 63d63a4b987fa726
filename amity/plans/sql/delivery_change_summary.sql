-- Each valid delivered review line against the current stored version.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), rl AS (
  SELECT line_no, string_split(regexp_replace(value, '\r$', ''), '::') AS f
  FROM landing_lines WHERE file_name = 'review.csv'
), review_lines AS (
  SELECT line_no, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id,
         CAST(regexp_replace(f[4], '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS DOUBLE) AS stars
  FROM rl
  WHERE len(f) >= 4 AND f[1] <> '' AND f[2] <> '' AND f[3] <> ''
    AND regexp_matches(regexp_replace(f[4], '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
)
SELECT l.line_no, l.review_id,
       CASE WHEN c.review_id IS NULL THEN 'new'
            WHEN c.stars IS DISTINCT FROM l.stars THEN 'changed' ELSE 'unchanged' END AS change,
       l.stars, c.stars AS stored_stars
FROM review_lines l LEFT JOIN cur c ON l.review_id = c.review_id
