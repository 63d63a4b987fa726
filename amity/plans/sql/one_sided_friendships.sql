-- Listings u -> v (u != v) that v does not return.
WITH listed AS (
  SELECT DISTINCT user_id AS src, CAST(tok AS BIGINT) AS dst
  FROM (SELECT user_id, unnest(friends) AS tok FROM friend_lists) WHERE tok <> ''
)
SELECT l.src AS listed_by, l.dst AS listed_id,
       l.dst IN (SELECT user_id FROM friend_lists) AS owner_has_row
FROM listed l
WHERE l.src <> l.dst AND NOT EXISTS (SELECT 1 FROM listed r WHERE r.src = l.dst AND r.dst = l.src)
