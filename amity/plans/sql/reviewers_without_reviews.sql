-- Reviewer ids that no review row names, with their reviewer-row count.
SELECT user_id, count(*) AS row_count FROM reviewers
WHERE user_id NOT IN (SELECT user_id FROM reviews) GROUP BY user_id
