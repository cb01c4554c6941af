WITH RECURSIVE names AS (
    SELECT record_no, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS name FROM listings
), links AS (
    SELECT DISTINCT a.business_id AS one, b.business_id AS other
    FROM nearby JOIN names x ON x.record_no = a.record_no JOIN names y ON y.record_no = b.record_no
    WHERE x.name = y.name AND x.name != '' AND distance_m <= 100
), reachable(business_id, reached) AS (
    SELECT business_id, business_id FROM businesses
    UNION
    SELECT business_id, other FROM reachable JOIN links ON reached = one
)
SELECT business_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
