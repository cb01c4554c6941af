SELECT state, city, postal_code,
       round(quantile_cont(604800 - open_seconds, 0.5))::BIGINT AS close_p50,
       round(quantile_cont(604800 - open_seconds, 0.95))::BIGINT AS close_p95
FROM reportable GROUP BY ALL
