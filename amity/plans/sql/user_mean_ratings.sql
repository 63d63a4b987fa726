-- Rated review rows and mean stars per reviewer id.
SELECT user_id, count(*) AS review_count, avg(stars) AS avg_rating
FROM reviews WHERE stars IS NOT NULL GROUP BY user_id
