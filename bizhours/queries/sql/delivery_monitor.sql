WITH arrivals AS (
    SELECT feed, delivered_at::DATE AS delivery_day, delivered_at,
           delivered_at > happened_at + INTERVAL 24 HOUR AS is_late
    FROM (SELECT 'reviews' AS feed, delivered_at, written_at AS happened_at FROM deliveries
          UNION ALL SELECT 'business_updates', delivered_at, changed_at FROM business_updates)
), daily AS (
    SELECT feed, delivery_day, count(delivered_at) AS deliveries,
           count(*) FILTER (is_late) AS late_deliveries
    FROM (SELECT feed, unnest(generate_series(min(delivery_day), max(delivery_day),
                                              INTERVAL 1 DAY))::DATE AS delivery_day
          FROM arrivals GROUP BY feed)
    LEFT JOIN arrivals USING (feed, delivery_day)
    GROUP BY feed, delivery_day
)
SELECT *, CASE WHEN deliveries = 0 THEN 'outage' WHEN expected IS NULL THEN 'ok'
               WHEN deliveries < expected / 2 THEN 'low' WHEN deliveries > 2 * expected THEN 'high'
               ELSE 'ok' END AS status
FROM (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(deliveries) OVER week END AS expected
    FROM daily
    WINDOW week AS (PARTITION BY feed ORDER BY delivery_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
