SELECT state, category, count(*) AS businesses, count(*) FILTER (late_days > 0) AS open_late,
       count(*) FILTER (no_sunday) AS no_sunday,
       round(quantile_cont(open_seconds, 0.5))::BIGINT AS open_p50,
       round(quantile_cont(open_seconds, 0.95))::BIGINT AS open_p95
FROM (SELECT *, unnest(category_list) AS category FROM reportable)
GROUP BY state, category
