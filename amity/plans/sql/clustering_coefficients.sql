-- Degree, triangles and local clustering coefficient per id with a friend.
WITH listed AS (
  SELECT user_id AS src, CAST(tok AS BIGINT) AS dst
  FROM (SELECT user_id, unnest(friends) AS tok FROM friend_lists) WHERE tok <> ''
), edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM listed WHERE src <> dst
), adj AS (
  SELECT a AS u, b AS v FROM edges UNION ALL SELECT b, a FROM edges
), nodes AS (
  SELECT user_id AS id FROM friend_lists UNION SELECT dst FROM listed
), tri AS (
  SELECT e1.a AS x, e1.b AS y, e2.b AS z
  FROM edges e1 JOIN edges e2 ON e1.a = e2.a AND e1.b < e2.b
  JOIN edges e3 ON e3.a = e1.b AND e3.b = e2.b
), corners AS (
  SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri
), deg AS (SELECT u AS id, count(*) AS d FROM adj GROUP BY u),
t AS (SELECT id, count(*) AS t FROM corners GROUP BY id)
SELECT deg.id AS user_id, CAST(deg.d AS BIGINT) AS degree, CAST(coalesce(t.t, 0) AS BIGINT) AS triangles,
       CASE WHEN deg.d >= 2 THEN 2.0 * coalesce(t.t, 0) / (deg.d * (deg.d - 1)) END AS coefficient
FROM deg LEFT JOIN t ON deg.id = t.id
