-- Business ids that no review row names, with their business-row count.
SELECT business_id, count(*) AS row_count FROM businesses
WHERE business_id NOT IN (SELECT business_id FROM reviews) GROUP BY business_id
