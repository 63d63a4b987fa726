-- Review rows whose reviewer or business is missing from its table.
SELECT review_id, user_id, business_id, loaded_at,
       user_id NOT IN (SELECT user_id FROM reviewers) AS missing_user,
       business_id NOT IN (SELECT business_id FROM businesses) AS missing_business
FROM reviews
WHERE user_id NOT IN (SELECT user_id FROM reviewers) OR business_id NOT IN (SELECT business_id FROM businesses)
