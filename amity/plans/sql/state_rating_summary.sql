-- Current rated reviews of known businesses per state code of the address.
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), addr AS (
  SELECT b.business_id,
         (SELECT min(full_address) FROM businesses x
          WHERE x.business_id = b.business_id AND x.full_address IS NOT NULL AND x.full_address <> '') AS a
  FROM (SELECT DISTINCT business_id FROM businesses) b
), st AS (
  SELECT business_id,
         CASE WHEN a IS NOT NULL AND contains(a, ', ')
              THEN regexp_replace(split_part(ltrim(string_split(a, ', ')[-1]), ' ', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
         END AS state
  FROM addr
)
SELECT st.state, count(DISTINCT r.business_id) AS business_count, count(*) AS review_count, avg(r.stars) AS avg_rating
FROM cur r JOIN st ON r.business_id = st.business_id WHERE r.stars IS NOT NULL GROUP BY st.state
