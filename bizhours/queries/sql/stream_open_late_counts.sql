SELECT state, city, count(*) AS count
FROM current_listings WHERE is_located AND late_days > 0 GROUP BY ALL
