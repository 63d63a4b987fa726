-- Undirected friendships with the number of ids that are friends of both ends.
WITH listed AS (
  SELECT user_id AS src, CAST(tok AS BIGINT) AS dst
  FROM (SELECT user_id, unnest(friends) AS tok FROM friend_lists) WHERE tok <> ''
), edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM listed WHERE src <> dst
), adj AS (
  SELECT a AS u, b AS v FROM edges UNION ALL SELECT b, a FROM edges
)
SELECT e.a AS user_a, e.b AS user_b,
       CAST((SELECT count(*) FROM adj x JOIN adj y ON x.v = y.v WHERE x.u = e.a AND y.u = e.b) AS BIGINT)
         AS mutual_count
FROM edges e
