SELECT *, CASE WHEN listing_rows = 0 THEN 'unlisted' WHEN declared IS NULL THEN 'undeclared'
               WHEN delivered < declared THEN 'fewer' WHEN delivered > declared THEN 'more'
               ELSE 'equal' END AS status
FROM (
    SELECT business_id, coalesce(copies, 0) AS listing_rows, declared, coalesce(ids, 0) AS delivered
    FROM (SELECT business_id, count(*) AS copies, max(review_count) AS declared
          FROM businesses GROUP BY ALL)
    FULL JOIN (SELECT business_id, count(DISTINCT review_id) AS ids FROM reviews GROUP BY ALL)
    USING (business_id))
