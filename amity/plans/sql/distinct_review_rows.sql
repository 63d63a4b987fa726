-- Every distinct review row once.
SELECT DISTINCT review_id, user_id, business_id, stars, created_at, loaded_at FROM reviews
