-- Shortest friendship distance from id 1 to every id it reaches.
WITH RECURSIVE listed AS (
  SELECT user_id AS src, CAST(tok AS BIGINT) AS dst
  FROM (SELECT user_id, unnest(friends) AS tok FROM friend_lists) WHERE tok <> ''
), edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM listed WHERE src <> dst
), adj AS (
  SELECT a AS u, b AS v FROM edges UNION ALL SELECT b, a FROM edges
), nodes AS (
  SELECT user_id AS id FROM friend_lists UNION SELECT dst FROM listed
), bfs(id, hops) AS (
  SELECT id, 0 FROM nodes WHERE id = 1
  UNION
  SELECT adj.v, bfs.hops + 1 FROM bfs JOIN adj ON bfs.id = adj.u WHERE bfs.hops < 64
)
SELECT id AS user_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY id
