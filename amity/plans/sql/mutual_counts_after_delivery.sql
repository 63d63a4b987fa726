-- Undirected mutual-friend counts after delivered adjacency lines replace their owners' rows.
WITH ml AS (
  SELECT line_no, regexp_replace(value, '\r$', '') AS text
  FROM landing_lines WHERE file_name = 'mutual.txt'
), parts AS (
  SELECT text, strpos(text, chr(9)) AS tab,
         regexp_replace(split_part(text, chr(9), 1), '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS owner_text,
         string_split(substr(text, strpos(text, chr(9)) + 1), ',') AS toks
  FROM ml
), delivered AS (
  SELECT CAST(owner_text AS BIGINT) AS user_id, toks AS friends FROM parts
  WHERE tab > 0 AND regexp_matches(owner_text, '^[+-]?[0-9]+$') AND TRY_CAST(owner_text AS BIGINT) IS NOT NULL
    AND len(list_filter(toks, lambda t: t <> '' AND (NOT regexp_matches(regexp_replace(t, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g'), '^[+-]?[0-9]+$')
                                               OR TRY_CAST(regexp_replace(t, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS BIGINT) IS NULL))) = 0
), lists AS (
  SELECT user_id, friends FROM friend_lists WHERE user_id NOT IN (SELECT user_id FROM delivered)
  UNION ALL SELECT user_id, friends FROM delivered
), listed AS (
  SELECT user_id AS src, CAST(tok AS BIGINT) AS dst
  FROM (SELECT user_id, unnest(friends) AS tok FROM lists) WHERE tok <> ''
), edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM listed WHERE src <> dst
), adj AS (
  SELECT a AS u, b AS v FROM edges UNION ALL SELECT b, a FROM edges
)
SELECT e.a AS user_a, e.b AS user_b,
       CAST((SELECT count(*) FROM adj x JOIN adj y ON x.v = y.v WHERE x.u = e.a AND y.u = e.b) AS BIGINT) AS mutual_count
FROM edges e
