-- Number of listed pairs and the exact median of their literal mutual counts.
WITH list_rows AS (
  SELECT row_number() OVER () AS rid, user_id AS owner, friends FROM friend_lists
), row_tokens AS (
  SELECT DISTINCT rid, tok FROM (SELECT rid, unnest(friends) AS tok FROM list_rows)
), occurrences AS (
  SELECT DISTINCT least(owner, CAST(tok AS BIGINT)) AS a, greatest(owner, CAST(tok AS BIGINT)) AS b, rid
  FROM (SELECT rid, owner, unnest(friends) AS tok FROM list_rows) WHERE tok <> ''
), pair_rows AS (
  SELECT a, b, count(*) AS k FROM occurrences GROUP BY a, b
), token_hits AS (
  SELECT o.a, o.b, t.tok, count(*) AS hits
  FROM occurrences o JOIN row_tokens t ON o.rid = t.rid GROUP BY o.a, o.b, t.tok
), counts AS (
  SELECT p.a AS user_a, p.b AS user_b, CAST(count(h.tok) AS BIGINT) AS mutual_count
  FROM pair_rows p LEFT JOIN token_hits h ON p.a = h.a AND p.b = h.b AND h.hits = p.k
  GROUP BY p.a, p.b
)
SELECT count(*) AS pair_count, CAST(median(mutual_count) AS DOUBLE) AS median_count FROM counts
