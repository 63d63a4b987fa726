-- Current reviews merged with the latest delivered line of each review id.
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
), src AS (
  SELECT * FROM review_lines QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1
)
SELECT coalesce(s.review_id, c.review_id) AS review_id,
       CASE WHEN s.review_id IS NOT NULL THEN s.user_id ELSE c.user_id END AS user_id,
       CASE WHEN s.review_id IS NOT NULL THEN s.business_id ELSE c.business_id END AS business_id,
       CASE WHEN s.review_id IS NOT NULL THEN s.stars ELSE c.stars END AS stars,
       s.review_id IS NOT NULL AS from_delivery
FROM cur c FULL OUTER JOIN src s ON c.review_id = s.review_id
