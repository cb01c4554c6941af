WITH links AS (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY business_id) AS authors
    FROM reviews WHERE cool > 0 AND user_id IS NOT NULL GROUP BY user_id, business_id
)
SELECT a.business_id,
       row_number() OVER (PARTITION BY a.business_id
                          ORDER BY count(*) DESC, b.business_id)::INTEGER AS place,
       b.business_id AS other_id, count(*) AS shared_authors,
       count(*) / (a.authors + b.authors - count(*)) AS jaccard
FROM links a JOIN links b ON a.user_id = b.user_id AND a.business_id != b.business_id
GROUP BY a.business_id, b.business_id, a.authors, b.authors
HAVING count(*) >= 2
QUALIFY place <= 5
