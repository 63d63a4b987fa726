-- Business ids with at least two distinct (address, categories) versions.
SELECT business_id, count(*) AS row_count,
       count(DISTINCT (coalesce(full_address, chr(0) || 'null'), coalesce(categories_raw, chr(0) || 'null'))) AS version_count
FROM businesses GROUP BY business_id
HAVING count(DISTINCT (coalesce(full_address, chr(0) || 'null'), coalesce(categories_raw, chr(0) || 'null'))) >= 2
