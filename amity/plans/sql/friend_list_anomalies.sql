-- Per owner: line count and counts of empty, padded, repeated and self tokens.
WITH per_row AS (
  SELECT user_id,
         len(list_filter(friends, lambda t: t = '')) AS empty,
         len(list_filter(friends, lambda t: t <> '' AND t <> trim(t))) AS padded,
         len(friends) - len(list_distinct(friends)) - (CASE WHEN list_contains(friends, NULL) THEN 1 ELSE 0 END) AS repeated,
         len(list_filter(friends, lambda t: t <> '' AND TRY_CAST(t AS BIGINT) = user_id)) AS self
  FROM friend_lists
), agg AS (
  SELECT user_id, count(*) AS line_count, CAST(sum(empty) AS BIGINT) AS empty_tokens,
         CAST(sum(padded) AS BIGINT) AS padded_tokens, CAST(sum(repeated) AS BIGINT) AS repeated_tokens,
         CAST(sum(self) AS BIGINT) AS self_listings
  FROM per_row GROUP BY user_id
)
SELECT * FROM agg
WHERE line_count > 1 OR empty_tokens > 0 OR padded_tokens > 0 OR repeated_tokens > 0 OR self_listings > 0
