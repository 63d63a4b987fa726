-- Valid user.csv lines: at least three '::' fields and a non-empty id.
WITH ul AS (
  SELECT line_no, string_split(regexp_replace(value, '\r$', ''), '::') AS f
  FROM landing_lines WHERE file_name = 'user.csv'
)
SELECT line_no, f[1] AS user_id, f[2] AS name, f[3] AS url FROM ul WHERE len(f) >= 3 AND f[1] <> ''
