-- Top contributors report: header, then name padded to 20 and the percentage, in rank order.
WITH shares AS (
  SELECT user_id, (count(*) / (SELECT count(*) FROM reviews)) * 100 AS pct FROM reviews GROUP BY user_id
), top AS (
  SELECT s.user_id, u.name, s.pct FROM shares s JOIN reviewers u ON s.user_id = u.user_id
  ORDER BY s.pct DESC, s.user_id, u.name NULLS FIRST LIMIT 10
)
SELECT CAST(1 AS BIGINT) AS line_no, 'Name' || repeat(' ', 16) || 'Contribution' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY pct DESC, user_id, name NULLS FIRST),
       coalesce(name, '') || repeat(' ', greatest(0, 20 - length(coalesce(name, '')))) || CAST(pct AS VARCHAR)
FROM top
