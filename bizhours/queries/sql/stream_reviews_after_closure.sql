SELECT update_id, u.business_id, changed_at, count(DISTINCT review_id) AS reviews_after,
       min(written_at) AS first_review_at
FROM business_updates u
LEFT JOIN deliveries r ON r.business_id = u.business_id
    AND written_at > changed_at AND written_at <= changed_at + INTERVAL 30 DAY
WHERE is_deleted OR is_open = 0
GROUP BY update_id, u.business_id, changed_at
