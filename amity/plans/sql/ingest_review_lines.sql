-- Valid review.csv lines: at least four '::' fields, ids non-empty, stars a decimal number.
WITH rl AS (
  SELECT line_no, string_split(regexp_replace(value, '\r$', ''), '::') AS f
  FROM landing_lines WHERE file_name = 'review.csv'
), review_lines AS (
  SELECT line_no, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id,
         CAST(regexp_replace(f[4], '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS DOUBLE) AS stars
  FROM rl
  WHERE len(f) >= 4 AND f[1] <> '' AND f[2] <> '' AND f[3] <> ''
    AND regexp_matches(regexp_replace(f[4], '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
)
SELECT * FROM review_lines
