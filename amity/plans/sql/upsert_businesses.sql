-- One row per business id: least stored version, replaced by the latest delivered line.
WITH bl AS (
  SELECT line_no, string_split(regexp_replace(value, '\r$', ''), '::') AS f
  FROM landing_lines WHERE file_name = 'business.csv'
), src AS (
  SELECT f[1] AS business_id, f[2] AS full_address, f[3] AS categories_raw FROM bl
  WHERE len(f) >= 3 AND f[1] <> '' AND starts_with(f[3], 'List(') AND ends_with(f[3], ')')
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1
), tgt AS (
  SELECT business_id, full_address, categories_raw FROM businesses
  QUALIFY row_number() OVER (PARTITION BY business_id
                             ORDER BY full_address ASC NULLS LAST, categories_raw ASC NULLS LAST) = 1
)
SELECT coalesce(s.business_id, t.business_id) AS business_id,
       CASE WHEN s.business_id IS NOT NULL THEN s.full_address ELSE t.full_address END AS full_address,
       CASE WHEN s.business_id IS NOT NULL THEN s.categories_raw ELSE t.categories_raw END AS categories_raw,
       s.business_id IS NOT NULL AS from_delivery
FROM tgt t FULL OUTER JOIN src s ON t.business_id = s.business_id
