-- For each id, the ten non-friends sharing the most friends (undirected friendship).
WITH listed AS (
  SELECT user_id AS src, CAST(tok AS BIGINT) AS dst
  FROM (SELECT user_id, unnest(friends) AS tok FROM friend_lists) WHERE tok <> ''
), edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM listed WHERE src <> dst
), adj AS (
  SELECT a AS u, b AS v FROM edges UNION ALL SELECT b, a FROM edges
), shared AS (
  SELECT x.u AS user_id, y.u AS candidate_id, count(*) AS mutual_count
  FROM adj x JOIN adj y ON x.v = y.v AND x.u <> y.u
  WHERE NOT EXISTS (SELECT 1 FROM adj f WHERE f.u = x.u AND f.v = y.u)
  GROUP BY x.u, y.u
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank
  FROM shared
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, mutual_count FROM ranked WHERE rank <= 10
