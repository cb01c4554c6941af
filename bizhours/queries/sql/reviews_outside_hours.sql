SELECT business_id, count(*) AS reviews, count(*) FILTER (is_outside) AS outside_reviews,
       count(*) FILTER (is_outside AND cool > 0) AS outside_cool_reviews
FROM (
    SELECT business_id, cool, NOT EXISTS (
               SELECT 1 FROM listings l JOIN open_spans USING (record_no)
               WHERE l.business_id = r.business_id AND start <= r.minute AND r.minute < stop
           ) AS is_outside
    FROM (SELECT *, 1440 * (isodow(written_at) - 1) + 60 * hour(written_at)
                    + minute(written_at) AS minute
          FROM deliveries WHERE written_at IS NOT NULL) r)
WHERE business_id IN (SELECT business_id FROM businesses WHERE hours IS NOT NULL)
GROUP BY business_id
