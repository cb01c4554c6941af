WITH runs AS (
    SELECT unnest(['2024-10-01', '2024-11-01', '2024-12-01', '2025-01-01'])::DATE AS run_date
), known AS (
    SELECT DISTINCT ON (run_date, business_id) * FROM runs JOIN updates ON delivered_at < run_date
    ORDER BY changed_at DESC, update_id DESC
)
SELECT run_date, state, city, count(*) AS count
FROM (
    SELECT * FROM (SELECT * FROM runs, listings) ANTI JOIN known USING (run_date, business_id)
    UNION ALL
    SELECT * FROM known WHERE NOT is_deleted)
WHERE is_located AND late_days > 0
GROUP BY ALL
