-- Mean stars per reviewer over businesses whose address contains 'Pittsburgh'
-- (each matching business row weighs the review again), joined to every
-- reviewer row of that id.
WITH means AS (
  SELECT r.user_id, avg(r.stars) AS avg_rating
  FROM reviews r JOIN businesses b ON r.business_id = b.business_id
  WHERE r.stars IS NOT NULL AND contains(b.full_address, 'Pittsburgh')
  GROUP BY r.user_id
)
SELECT m.user_id, u.name, m.avg_rating FROM means m JOIN reviewers u ON m.user_id = u.user_id
