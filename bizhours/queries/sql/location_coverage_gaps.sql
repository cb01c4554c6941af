-- A gap starts at minute 0 or where a span stops, if no span covers that minute.
WITH spans AS (
    SELECT DISTINCT state, city, postal_code, start, stop
    FROM reportable LEFT JOIN open_spans USING (record_no) WHERE is_open = 1
)
SELECT state, city, postal_code, gap_start,
       coalesce(min(start) FILTER (start > gap_start), 10080) AS gap_end
FROM (SELECT DISTINCT state, city, postal_code, unnest([0, stop]) AS gap_start FROM spans)
JOIN spans USING (state, city, postal_code)
WHERE gap_start < 10080
GROUP BY state, city, postal_code, gap_start
HAVING count(*) FILTER (start <= gap_start AND gap_start < stop) = 0
