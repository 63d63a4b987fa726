-- Number and mean of the reviews by people from a business's own state and from other states.
WITH current AS (
    SELECT DISTINCT ON (review_id) * FROM reviews ORDER BY review_id, loaded_at DESC),
address AS (
    SELECT business_id, min(full_address) AS a FROM businesses WHERE full_address <> '' GROUP BY ALL),
states AS (
    SELECT business_id, trim(split_part(ltrim(regexp_extract(a, '.*, (.*)$', 1, 's')), ' ', 1)) AS state
    FROM address WHERE contains(a, ', ')),
r AS (SELECT c.*, s.state FROM current c JOIN states s USING (business_id) WHERE stars IS NOT NULL),
per_state AS (SELECT user_id, state, count(*) AS n FROM r GROUP BY ALL),
homes AS (
    SELECT user_id, state AS home FROM per_state
    QUALIFY sum(n) OVER (PARTITION BY user_id) >= 3 AND 2 * n > sum(n) OVER (PARTITION BY user_id))
SELECT business_id, state,
    count(*) FILTER (home = state) AS local_reviews, avg(stars) FILTER (home = state) AS local_avg,
    count(*) FILTER (home <> state) AS visitor_reviews, avg(stars) FILTER (home <> state) AS visitor_avg
FROM r JOIN homes USING (user_id) GROUP BY ALL
