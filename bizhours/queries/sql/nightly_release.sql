WITH runs AS (
    SELECT run_date,
           EXISTS (SELECT 1 FROM reviews WHERE delivered_at::DATE = run_date - 1) AS is_published
    FROM (SELECT unnest(['2024-11-10', '2024-11-14', '2025-01-01'])::DATE AS run_date)
), known AS (
    SELECT DISTINCT ON (run_date, business_id) * FROM runs JOIN updates ON delivered_at < run_date
    ORDER BY changed_at DESC, update_id DESC
), listed AS (
    SELECT * FROM (
        SELECT * FROM (SELECT * FROM runs, listings) ANTI JOIN known USING (run_date, business_id)
        UNION ALL
        SELECT * FROM known WHERE NOT is_deleted)
    WHERE is_located AND hours IS NOT NULL
), scores AS (
    SELECT run_date, business_id, count(*) AS score
    FROM (SELECT DISTINCT ON (run_date, review_id) * FROM runs JOIN reviews ON delivered_at < run_date
          ORDER BY delivered_at DESC)
    WHERE cool > 0 GROUP BY ALL
), figures AS (
    SELECT run_date, 'percentiles' AS report, round(median(open_seconds))::BIGINT AS figure
    FROM listed GROUP BY run_date, state, city, postal_code
    UNION ALL
    SELECT run_date, 'open_late', count(*) FROM listed WHERE late_days > 0 GROUP BY run_date, state, city
    UNION ALL
    SELECT run_date, 'coolest', coalesce(max(score), 0)
    FROM (SELECT DISTINCT ON (run_date, business_id) * FROM listed WHERE no_sunday
          ORDER BY state, city, postal_code)
    LEFT JOIN scores USING (run_date, business_id)
    GROUP BY run_date, state, city, postal_code
), served AS (
    SELECT run_date, unnest(['percentiles', 'open_late', 'coolest']) AS report,
           IF(is_published, 'published', 'held') AS status,
           max(IF(is_published, run_date, NULL)) OVER (ORDER BY run_date) AS served_run
    FROM runs
)
SELECT s.run_date, s.report, status, served_run,
       IF(served_run IS NULL, NULL, count(figure)) AS row_count,
       IF(served_run IS NULL, NULL, coalesce(sum(figure), 0))::BIGINT AS total
FROM served s LEFT JOIN figures f ON f.run_date = served_run AND f.report = s.report
GROUP BY s.run_date, s.report, status, served_run
