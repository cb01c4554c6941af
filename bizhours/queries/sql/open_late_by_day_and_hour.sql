SELECT state, city, day_name, after_hour::INTEGER AS after_hour,
       count(*) FILTER (closes > 60 * after_hour) AS open_businesses,
       open_businesses / count(*) AS share
FROM (SELECT * FROM reportable, days, range(18, 24) AS evening(after_hour))
LEFT JOIN open_days USING (record_no, day_name)
GROUP BY state, city, day_name, after_hour
