SELECT state, city, postal_code,
       round(quantile_cont(open_seconds, 0.5))::BIGINT AS open_p50,
       round(quantile_cont(open_seconds, 0.95))::BIGINT AS open_p95
FROM reportable GROUP BY ALL
