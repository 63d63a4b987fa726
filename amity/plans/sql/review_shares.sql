-- Rows per reviewer id and their percentage of all review rows.
SELECT user_id, count(*) AS review_count, (count(*) / (SELECT count(*) FROM reviews)) * 100 AS contribution_pct
FROM reviews GROUP BY user_id
