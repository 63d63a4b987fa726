-- One row per reviewer id: least stored version, replaced by the latest delivered line.
WITH ul AS (
  SELECT line_no, string_split(regexp_replace(value, '\r$', ''), '::') AS f
  FROM landing_lines WHERE file_name = 'user.csv'
), src AS (
  SELECT f[1] AS user_id, f[2] AS name, f[3] AS url FROM ul WHERE len(f) >= 3 AND f[1] <> ''
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1
), tgt AS (
  SELECT user_id, name, url FROM reviewers
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY name ASC NULLS LAST, url ASC NULLS LAST) = 1
)
SELECT coalesce(s.user_id, t.user_id) AS user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.user_id IS NOT NULL THEN s.url ELSE t.url END AS url,
       s.user_id IS NOT NULL AS from_delivery
FROM tgt t FULL OUTER JOIN src s ON t.user_id = s.user_id
