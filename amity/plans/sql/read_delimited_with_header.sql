-- Inferred type, records and nulls of every column of the delivered files.
WITH h(file_name, position, column_name) AS (
  VALUES ('review.csv', 1, 'review_id'), ('review.csv', 2, 'user_id'), ('review.csv', 3, 'business_id'),
         ('review.csv', 4, 'stars'), ('business.csv', 1, 'business_id'), ('business.csv', 2, 'full_address'),
         ('business.csv', 3, 'categories'), ('user.csv', 1, 'user_id'), ('user.csv', 2, 'name'), ('user.csv', 3, 'url')
), l AS (
  SELECT file_name, CASE WHEN value LIKE '%' || chr(13) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM landing_lines
), v AS (
  SELECT h.*, line, nullif(string_split(line, '::')[position], '') AS value
  FROM h LEFT JOIN l ON l.file_name = h.file_name AND line <> ''
)
SELECT file_name, position, column_name,
       CASE WHEN count(value) = 0 THEN 'STRING'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL)
              FILTER (value IS NOT NULL) THEN 'BIGINT'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) FILTER (value IS NOT NULL) THEN 'DOUBLE'
            ELSE 'STRING' END AS data_type,
       count(line) AS row_count, count(line) - count(value) AS null_count
FROM v GROUP BY file_name, position, column_name
