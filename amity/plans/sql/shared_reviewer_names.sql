-- Names carried by at least two reviewer ids.
SELECT name, count(DISTINCT user_id) AS id_count, count(*) AS row_count
FROM reviewers WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT user_id) >= 2
