SELECT state, city, hour::INTEGER AS hour_of_week,
       count(DISTINCT business_id) FILTER (start <= 60 * hour AND 60 * hour < stop) AS open_businesses
FROM reportable LEFT JOIN open_spans USING (record_no), range(168) AS week(hour)
GROUP BY state, city, hour
