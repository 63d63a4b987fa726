-- The row with the greatest loaded_at for every review id.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
SELECT review_id, user_id, business_id, stars, created_at, loaded_at FROM cur
