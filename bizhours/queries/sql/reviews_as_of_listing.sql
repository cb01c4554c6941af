SELECT review_id, r.business_id, review_date,
       CASE WHEN is_deleted THEN 'deleted' WHEN NOT is_deleted THEN 'update'
            WHEN s.business_id IS NOT NULL THEN 'snapshot' ELSE 'unlisted' END AS basis,
       update_id,
       CASE basis WHEN 'update' THEN u.open_seconds WHEN 'snapshot' THEN s.longest END AS open_seconds
FROM deliveries r
ASOF LEFT JOIN (SELECT DISTINCT ON (business_id, changed_at) * FROM updates ORDER BY update_id DESC) u
    ON u.business_id = r.business_id AND u.changed_at <= r.written_at
LEFT JOIN (SELECT business_id, max(open_seconds) AS longest FROM listings GROUP BY ALL) s
    ON s.business_id = r.business_id
WHERE written_at IS NOT NULL
