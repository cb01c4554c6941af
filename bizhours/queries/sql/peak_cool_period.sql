WITH cool AS (SELECT * FROM deliveries WHERE cool > 0 AND written_at IS NOT NULL)
SELECT DISTINCT ON (business_id) business_id, count(*) AS cool_reviews,
       count(*) FILTER (written_at >= period_start
                        AND written_at < period_start + INTERVAL 30 DAY) AS peak_reviews,
       period_start
FROM (SELECT DISTINCT business_id, written_at AS period_start FROM cool) JOIN cool USING (business_id)
GROUP BY business_id, period_start
ORDER BY peak_reviews DESC, period_start
