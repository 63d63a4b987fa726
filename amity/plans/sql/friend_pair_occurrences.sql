-- One canonical pair per (list row, non-empty token), with the owner and its raw list.
SELECT user_id AS owner_id, CAST(tok AS BIGINT) AS friend_id,
       least(user_id, CAST(tok AS BIGINT)) AS user_a, greatest(user_id, CAST(tok AS BIGINT)) AS user_b, friends
FROM (SELECT user_id, friends, unnest(friends) AS tok FROM friend_lists) WHERE tok <> ''
