WITH before AS (
    SELECT state, city, postal_code,
           round(quantile_cont(open_seconds, 0.5))::BIGINT AS old_p50,
           round(quantile_cont(open_seconds, 0.95))::BIGINT AS old_p95
    FROM reportable GROUP BY ALL
), after AS (
    SELECT state, city, postal_code,
           round(quantile_cont(open_seconds, 0.5))::BIGINT AS new_p50,
           round(quantile_cont(open_seconds, 0.95))::BIGINT AS new_p95
    FROM current_listings WHERE hours IS NOT NULL AND is_located GROUP BY ALL
)
SELECT state, city, postal_code,
       CASE WHEN old_p50 IS NULL THEN 'added' WHEN new_p50 IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       old_p50, old_p95, new_p50, new_p95
FROM before FULL JOIN after USING (state, city, postal_code)
WHERE old_p50 IS DISTINCT FROM new_p50 OR old_p95 IS DISTINCT FROM new_p95
