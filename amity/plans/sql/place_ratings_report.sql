-- Place ratings report: header, then name padded to 20 and the mean, ordered by (user_id, name).
WITH means AS (
  SELECT r.user_id, avg(r.stars) AS avg_rating
  FROM reviews r JOIN businesses b ON r.business_id = b.business_id
  WHERE r.stars IS NOT NULL AND contains(b.full_address, 'Pittsburgh')
  GROUP BY r.user_id
), body AS (
  SELECT m.user_id, u.name, m.avg_rating FROM means m JOIN reviewers u ON m.user_id = u.user_id
)
SELECT CAST(1 AS BIGINT) AS line_no, 'Username' || repeat(' ', 12) || 'Rating' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY user_id NULLS FIRST, name NULLS FIRST, avg_rating),
       coalesce(name, '') || repeat(' ', greatest(0, 20 - length(coalesce(name, '')))) || CAST(avg_rating AS VARCHAR)
FROM body
