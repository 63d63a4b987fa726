-- Distinct (business, category): wrapper removed, split on ',', white space stripped.
WITH cats AS (
  SELECT DISTINCT business_id,
         regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS category
  FROM (SELECT business_id,
               unnest(string_split(CASE WHEN length(categories_raw) > 6
                                        THEN substr(categories_raw, 6, length(categories_raw) - 6)
                                        ELSE '' END, ',')) AS c
        FROM businesses WHERE categories_raw IS NOT NULL)
)
SELECT business_id, category FROM cats
