-- Listed ids per undirected degree.
WITH listed AS (
  SELECT user_id AS src, CAST(tok AS BIGINT) AS dst
  FROM (SELECT user_id, unnest(friends) AS tok FROM friend_lists) WHERE tok <> ''
), edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM listed WHERE src <> dst
), adj AS (
  SELECT a AS u, b AS v FROM edges UNION ALL SELECT b, a FROM edges
), nodes AS (
  SELECT user_id AS id FROM friend_lists UNION SELECT dst FROM listed
), deg AS (
  SELECT n.id, (SELECT count(*) FROM adj WHERE u = n.id) AS d FROM nodes n
)
SELECT CAST(d AS BIGINT) AS degree, count(*) AS user_count FROM deg GROUP BY d
