WITH RECURSIVE points AS (
    SELECT DISTINCT ON (business_id) business_id, record_no
    FROM listings WHERE late_days > 0 AND is_placed ORDER BY latitude, longitude, record_no
), neighbours AS (
    SELECT a.business_id AS one, b.business_id AS other FROM nearby
    WHERE distance_m <= 200 AND one != other
      AND a.record_no IN (SELECT record_no FROM points)
      AND b.record_no IN (SELECT record_no FROM points)
), cores AS (
    SELECT one AS business_id FROM neighbours GROUP BY one HAVING count(*) >= 3
), reachable(business_id, reached) AS (
    SELECT business_id, business_id FROM cores
    UNION
    SELECT r.business_id, other
    FROM reachable r JOIN neighbours ON reached = one JOIN cores ON cores.business_id = other
), districts AS (
    SELECT business_id, min(reached) AS district FROM reachable GROUP BY ALL
), touched AS (
    SELECT one AS business_id, min(district) AS beside
    FROM neighbours JOIN districts ON districts.business_id = other GROUP BY one
)
SELECT business_id,
       CASE WHEN district IS NOT NULL THEN 'core' WHEN beside IS NOT NULL THEN 'edge'
            ELSE 'alone' END AS kind,
       coalesce(district, beside) AS district_id,
       nullif(count(district_id) OVER (PARTITION BY district_id), 0) AS district_size
FROM points LEFT JOIN districts USING (business_id) LEFT JOIN touched USING (business_id)
