-- Ratings that put a business with a decent record into alarm: mostly low ones among its latest ten.
WITH ratings AS (
    SELECT DISTINCT business_id, loaded_at, review_id, stars FROM reviews WHERE stars IS NOT NULL),
counted AS (
    SELECT *, avg(stars) OVER latest AS recent_avg, count(*) FILTER (stars <= 2) OVER latest AS recent_low,
        count(*) OVER before AS earlier, count(*) FILTER (stars <= 2) OVER before AS earlier_low,
        avg(stars) OVER before AS earlier_avg
    FROM ratings
    WINDOW latest AS (PARTITION BY business_id ORDER BY loaded_at, review_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
        before AS (PARTITION BY business_id ORDER BY loaded_at, review_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 10 PRECEDING)),
alarms AS (SELECT *, recent_low >= 6 AND earlier >= 10 AND 3 * earlier_low < earlier AS alarm FROM counted)
SELECT business_id, loaded_at, review_id, recent_avg, earlier_avg FROM alarms
QUALIFY alarm AND NOT coalesce(lag(alarm) OVER (PARTITION BY business_id ORDER BY loaded_at, review_id), false)
