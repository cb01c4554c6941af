WITH placed AS (
    SELECT state, city, date_trunc('month', written_at)::DATE AS month_start, review_id, cool
    FROM deliveries JOIN homes USING (business_id) WHERE written_at IS NOT NULL
), months AS (
    SELECT state, city, month_start, count(review_id) AS reviews,
           count(*) FILTER (cool > 0) AS cool_reviews
    FROM (SELECT state, city, unnest(generate_series(min(month_start), max(month_start),
                                                     INTERVAL 1 MONTH))::DATE AS month_start
          FROM placed GROUP BY state, city)
    LEFT JOIN placed USING (state, city, month_start)
    GROUP BY state, city, month_start
)
SELECT *, cool_reviews - lag(cool_reviews) OVER so_far AS cool_change,
       (sum(cool_reviews) OVER so_far)::BIGINT AS cool_to_date
FROM months WINDOW so_far AS (PARTITION BY state, city ORDER BY month_start)
