WITH changes AS (
    SELECT DISTINCT ON (business_id, changed_at) *,
           CASE WHEN is_deleted THEN 'deleted' WHEN hours IS NULL THEN 'no_hours'
                ELSE 'listed' END AS status,
           [hours['Monday'], hours['Tuesday'], hours['Wednesday'], hours['Thursday'],
            hours['Friday'], hours['Saturday'], hours['Sunday']] AS week
    FROM updates ORDER BY update_id DESC
), starts AS (
    SELECT * FROM changes WINDOW timeline AS (PARTITION BY business_id ORDER BY changed_at)
    QUALIFY status IS DISTINCT FROM lag(status) OVER timeline
        OR status = 'listed' AND week IS DISTINCT FROM lag(week) OVER timeline
)
SELECT business_id, (row_number() OVER timeline)::INTEGER AS version_no, status,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to,
       IF(status = 'listed', open_seconds, NULL) AS open_seconds
FROM starts WINDOW timeline AS (PARTITION BY business_id ORDER BY changed_at)
