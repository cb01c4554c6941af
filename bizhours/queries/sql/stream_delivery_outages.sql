SELECT lag(first_after) OVER (ORDER BY first_after) AS last_before, first_after,
       (epoch_us(first_after) - epoch_us(last_before)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT delivered_at AS first_after FROM reviews)
QUALIFY first_after > last_before + INTERVAL 6 HOUR
