-- One row per data-quality check over the review rows.
WITH n AS (SELECT count(*) AS rows FROM reviews),
checks AS (
  SELECT 'rows' AS "check", (SELECT rows FROM n) AS bad_rows
  UNION ALL SELECT 'null_stars', count(*) FROM reviews WHERE stars IS NULL
  UNION ALL SELECT 'stars_out_of_range', count(*) FROM reviews WHERE stars IS NOT NULL AND stars NOT IN (1, 2, 3, 4, 5)
  UNION ALL SELECT 'exact_repeat_rows', (SELECT rows FROM n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
  UNION ALL SELECT 'edited_ids', count(*) FROM (SELECT review_id FROM reviews GROUP BY review_id HAVING count(DISTINCT loaded_at) > 1)
  UNION ALL SELECT 'unknown_user', count(*) FROM reviews WHERE user_id NOT IN (SELECT user_id FROM reviewers)
  UNION ALL SELECT 'unknown_business', count(*) FROM reviews WHERE business_id NOT IN (SELECT business_id FROM businesses)
  UNION ALL SELECT 'late_rows', count(*) FROM reviews WHERE epoch_us(loaded_at) - epoch_us(created_at) > 86400000000
  UNION ALL SELECT 'loaded_before_created', count(*) FROM reviews WHERE loaded_at < created_at
)
SELECT "check", CAST(bad_rows AS BIGINT) AS bad_rows, bad_rows / (SELECT rows FROM n) AS share FROM checks
