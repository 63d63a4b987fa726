-- Review rows per business and UTC day written (every row, none late).
SELECT business_id, CAST(created_at AS DATE) AS day, count(*) AS review_count
FROM reviews GROUP BY business_id, CAST(created_at AS DATE)
