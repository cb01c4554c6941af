-- A closure starts where a span stops and no other goes on, and lasts until the next start.
WITH closures AS (
    SELECT a.record_no, min((b.start - a.stop + 10080) % 10080) AS minutes
    FROM open_spans a JOIN open_spans b USING (record_no)
    GROUP BY a.record_no, a.stop
    HAVING NOT bool_or(b.start <= a.stop % 10080 AND a.stop % 10080 < b.stop)
)
SELECT business_id, open_seconds,
       IF(open_seconds = 0, 0, 604800 - 60 * coalesce(sum(minutes), 0))::BIGINT AS effective_seconds,
       IF(open_seconds = 0, 604800, 60 * coalesce(max(minutes), 0))::BIGINT AS longest_closed_seconds
FROM listings LEFT JOIN closures USING (record_no)
WHERE hours IS NOT NULL GROUP BY record_no, business_id, open_seconds
