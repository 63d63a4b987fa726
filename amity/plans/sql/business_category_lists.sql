-- Per business row: categories split on ', ' with no trimming.
SELECT business_id,
       string_split(CASE WHEN length(categories_raw) > 6
                         THEN substr(categories_raw, 6, length(categories_raw) - 6) ELSE '' END, ', ')
         AS categories
FROM businesses WHERE categories_raw IS NOT NULL
