-- Component of every listed id, labelled by its smallest id, with the component size.
WITH RECURSIVE listed AS (
  SELECT user_id AS src, CAST(tok AS BIGINT) AS dst
  FROM (SELECT user_id, unnest(friends) AS tok FROM friend_lists) WHERE tok <> ''
), edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM listed WHERE src <> dst
), adj AS (
  SELECT a AS u, b AS v FROM edges UNION ALL SELECT b, a FROM edges
), nodes AS (
  SELECT user_id AS id FROM friend_lists UNION SELECT dst FROM listed
), reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.id, adj.v FROM reach JOIN adj ON reach.r = adj.u
), comp AS (SELECT id, min(r) AS component_id FROM reach GROUP BY id)
SELECT id AS user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
