SELECT CASE grouping(state, city, postal_code)
           WHEN 0 THEN 'location' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS grain,
       state, city, postal_code, count(*) AS businesses,
       round(quantile_cont(open_seconds, 0.25))::BIGINT AS open_p25,
       round(quantile_cont(open_seconds, 0.5))::BIGINT AS open_p50,
       round(quantile_cont(open_seconds, 0.75))::BIGINT AS open_p75,
       round(quantile_cont(open_seconds, 0.95))::BIGINT AS open_p95,
       round(quantile_cont(604800 - open_seconds, 0.5))::BIGINT AS close_p50,
       round(quantile_cont(604800 - open_seconds, 0.95))::BIGINT AS close_p95
FROM reportable GROUP BY ROLLUP (state, city, postal_code) HAVING count(*) > 0
