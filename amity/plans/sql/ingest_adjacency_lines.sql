-- Valid mutual.txt lines: a TAB, an integer owner and integer (or empty) tokens; tokens kept raw.
WITH ml AS (
  SELECT line_no, regexp_replace(value, '\r$', '') AS text
  FROM landing_lines WHERE file_name = 'mutual.txt'
), parts AS (
  SELECT line_no, text, strpos(text, chr(9)) AS tab,
         regexp_replace(split_part(text, chr(9), 1), '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS owner_text,
         string_split(substr(text, strpos(text, chr(9)) + 1), ',') AS toks
  FROM ml
)
SELECT line_no, CAST(owner_text AS BIGINT) AS user_id, toks AS friends
FROM parts
WHERE tab > 0 AND regexp_matches(owner_text, '^[+-]?[0-9]+$') AND TRY_CAST(owner_text AS BIGINT) IS NOT NULL
  AND len(list_filter(toks, lambda t: t <> '' AND (NOT regexp_matches(regexp_replace(t, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g'), '^[+-]?[0-9]+$')
                                             OR TRY_CAST(regexp_replace(t, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS BIGINT) IS NULL))) = 0
