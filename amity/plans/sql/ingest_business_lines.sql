-- Valid business.csv lines: at least three fields, an id, and a List(...) category field.
WITH bl AS (
  SELECT line_no, string_split(regexp_replace(value, '\r$', ''), '::') AS f
  FROM landing_lines WHERE file_name = 'business.csv'
)
SELECT line_no, f[1] AS business_id, f[2] AS full_address, f[3] AS categories_raw,
       CASE WHEN length(f[3]) = 6 THEN []::VARCHAR[]
            ELSE list_transform(string_split(substr(f[3], 6, length(f[3]) - 6), ','),
                                lambda x: regexp_replace(x, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g')) END AS categories
FROM bl
WHERE len(f) >= 3 AND f[1] <> '' AND starts_with(f[3], 'List(') AND ends_with(f[3], ')')
