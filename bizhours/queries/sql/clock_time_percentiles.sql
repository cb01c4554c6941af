SELECT state, city, postal_code, count(*) AS open_days,
       quantile_cont(open_min, 0.5) AS opens_p50, quantile_cont(open_min, 0.95) AS opens_p95,
       quantile_cont(closes, 0.5) AS closes_p50, quantile_cont(closes, 0.95) AS closes_p95
FROM reportable JOIN open_days USING (record_no)
WHERE is_open = 1 GROUP BY ALL
