-- Ten named reviewer rows with the largest percentage of all review rows.
WITH shares AS (
  SELECT user_id, (count(*) / (SELECT count(*) FROM reviews)) * 100 AS contribution_pct
  FROM reviews GROUP BY user_id
)
SELECT s.user_id, u.name, s.contribution_pct
FROM shares s JOIN reviewers u ON s.user_id = u.user_id
ORDER BY s.contribution_pct DESC, s.user_id, u.name NULLS FIRST
LIMIT 10
