-- Definitions that the other statements build on. They favour plainness over speed.
WITH
days(day_no, day_name) AS (
    VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
           (5, 'Saturday'), (6, 'Sunday')
),

-- Every dump line; `doc` is null unless the line is exactly one JSON object.
dump_lines AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM (SELECT 'businesses' AS source, * FROM business_lines
          UNION ALL SELECT 'reviews', * FROM review_lines)
),
screened_businesses AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN coalesce(json_type(doc, '$.hours'), 'NULL') = 'NULL' THEN 'no_hours'
        WHEN json_type(doc, '$.hours') != 'OBJECT'
            OR NOT list_has_all(['VARCHAR', 'NULL'], key_types) THEN 'wrong_type'
        WHEN list_contains(key_types, 'NULL') THEN 'missing_field' END AS reason
    FROM (
        SELECT *, [coalesce(t, 'NULL') FOR t IN
                   json_type(doc, ['$.business_id', '$.state', '$.city', '$.postal_code'])] AS key_types
        FROM dump_lines WHERE source = 'businesses')
),
screened_reviews AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN coalesce(json_type(doc, '$.cool'), 'NULL') = 'NULL' THEN 'missing_field'
        WHEN cool IS NULL THEN 'wrong_type'
        WHEN cool <= 0 THEN NULL
        WHEN coalesce(json_type(doc, '$.business_id'), 'NULL') = 'NULL' THEN 'missing_field'
        WHEN json_type(doc, '$.business_id') != 'VARCHAR' THEN 'wrong_type' END AS reason
    FROM (
        SELECT *, doc ->> '$.business_id' AS business_id,
               CASE WHEN json_type(doc, '$.cool') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(doc ->> '$.cool' AS DOUBLE) END AS cool
        FROM dump_lines WHERE source = 'reviews')
),
decoded_reviews AS (
    SELECT line_id, file_name,
           IF(json_type(doc, '$.review_id') = 'VARCHAR', doc ->> '$.review_id', NULL) AS review_id,
           IF(json_type(doc, '$.user_id') = 'VARCHAR', doc ->> '$.user_id', NULL) AS user_id,
           IF(json_type(doc, '$.business_id') = 'VARCHAR', business_id, NULL) AS business_id,
           try_cast((doc -> '$.stars')::VARCHAR AS DOUBLE) AS stars,
           try_cast(IF(json_type(doc, '$.useful') LIKE '%INT', doc ->> '$.useful', NULL) AS BIGINT) AS useful,
           try_cast(IF(json_type(doc, '$.funny') LIKE '%INT', doc ->> '$.funny', NULL) AS BIGINT) AS funny,
           try_cast(IF(json_type(doc, '$.cool') LIKE '%INT', doc ->> '$.cool', NULL) AS BIGINT) AS cool,
           IF(json_type(doc, '$.text') = 'VARCHAR', doc ->> '$.text', NULL) AS text,
           IF(json_type(doc, '$.date') = 'VARCHAR', doc ->> '$.date', NULL) AS date
    FROM screened_reviews WHERE doc IS NOT NULL
),

-- Listings from the snapshot, the updates and the usable dump lines, each with its own number.
records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, *,
           state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL AS is_located,
           coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS is_placed,
           hours IS NOT NULL AND hours['Sunday'] IS NULL AS no_sunday,
           list_distinct([trim(piece, ' ') FOR piece IN string_split(categories, ',')
                          IF trim(piece, ' ') != '']) AS category_list
    FROM (
        SELECT 'snapshot' AS origin, * FROM businesses
        UNION ALL BY NAME
        SELECT 'update' AS origin, * FROM business_updates
        UNION ALL BY NAME
        SELECT 'dump' AS origin, doc ->> '$.business_id' AS business_id, doc ->> '$.state' AS state,
               doc ->> '$.city' AS city, doc ->> '$.postal_code' AS postal_code,
               json_transform(doc -> '$.hours', '"MAP(VARCHAR, VARCHAR)"') AS hours
        FROM screened_businesses WHERE reason IS NULL)
),

-- One row per record and readable day; `closes` counts on past midnight.
open_days AS (
    SELECT *, close_min + IF(close_min = 0 OR close_min < open_min, 1440, 0) AS closes
    FROM (
        SELECT record_no, day_no, day_name,
               (60 * n[1] + n[2])::INTEGER AS open_min, (60 * n[3] + n[4])::INTEGER AS close_min
        FROM (
            SELECT record_no, day_no, day_name,
                   [try_cast(digits AS DOUBLE)
                    FOR digits IN regexp_extract_all(hours[day_name], '[0-9]+')] AS n
            FROM records, days
            WHERE regexp_replace(hours[day_name], '[[:space:]]*\+?[0-9]+[[:space:]]*', '0', 'g')
                  = '0:0-0:0')
        WHERE n[1] < 24 AND n[2] < 60 AND n[3] < 24 AND n[4] < 60)
),
-- The same as non-empty spans of the week, with Sunday night cut off and put on Monday.
open_spans AS (
    SELECT record_no, greatest(1440 * day_no + open_min - shift, 0) AS start,
           least(1440 * day_no + closes - shift, 10080) AS stop
    FROM open_days, (VALUES (0), (10080)) AS shifts(shift)
    WHERE start < stop
),
measured AS (
    SELECT records.*, coalesce(late_days, 0) AS late_days,
           CASE WHEN hours IS NOT NULL THEN coalesce(seconds, 0) END AS open_seconds
    FROM records LEFT JOIN (
        SELECT record_no, (60 * sum(closes - open_min))::BIGINT AS seconds,
               (count(*) FILTER (closes > 21 * 60))::INTEGER AS late_days
        FROM open_days GROUP BY ALL) USING (record_no)
),
listings AS (SELECT * FROM measured WHERE origin = 'snapshot'),
updates AS (SELECT * FROM measured WHERE origin = 'update'),
dumped_listings AS (SELECT * FROM measured WHERE origin = 'dump'),
reportable AS (SELECT * FROM listings WHERE hours IS NOT NULL AND is_located),
current_listings AS (
    SELECT * FROM listings WHERE business_id NOT IN (SELECT business_id FROM updates)
    UNION ALL
    SELECT * FROM (SELECT DISTINCT ON (business_id) * FROM updates
                   ORDER BY changed_at DESC, update_id DESC)
    WHERE NOT is_deleted
),
homes AS (
    SELECT DISTINCT ON (business_id) business_id, state, city, postal_code
    FROM listings WHERE is_located ORDER BY state, city, postal_code
),

-- Review deliveries; `written_at` is null unless the date is valid.
deliveries AS (
    SELECT *, CASE WHEN regexp_full_match(review_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
                        AND review_date >= '0001'
                   THEN try_cast(review_date AS TIMESTAMP) END AS written_at
    FROM reviews
),
latest_reviews AS (SELECT DISTINCT ON (review_id) * FROM deliveries ORDER BY delivered_at DESC),
cool_counts AS (SELECT business_id, count(*) AS cool_reviews FROM reviews WHERE cool > 0 GROUP BY ALL),

-- All pairs of snapshot listings at most a kilometre apart, each listing with itself too.
nearby AS (
    SELECT a, b, 2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM (SELECT record_no, business_id, latitude, longitude FROM listings WHERE is_placed) a
    JOIN (SELECT record_no, business_id, latitude, longitude FROM listings WHERE is_placed) b
        ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE distance_m <= 1000
),

-- The three nightly reports.
percentiles_report AS (
    SELECT state, city, postal_code, count(*) AS businesses,
           round(quantile_cont(open_seconds, 0.5))::BIGINT AS open_p50,
           round(quantile_cont(open_seconds, 0.95))::BIGINT AS open_p95,
           round(quantile_cont(604800 - open_seconds, 0.5))::BIGINT AS close_p50,
           round(quantile_cont(604800 - open_seconds, 0.95))::BIGINT AS close_p95
    FROM dumped_listings GROUP BY ALL
),
open_late_report AS (
    SELECT state, city, count(*) AS count FROM dumped_listings WHERE late_days > 0 GROUP BY ALL
),
coolest_report AS (
    SELECT DISTINCT ON (state, city, postal_code) state, city, postal_code, business_id,
           (SELECT count(*) FROM screened_reviews r
            WHERE r.business_id = c.business_id AND reason IS NULL AND cool > 0) AS cool_reviews
    FROM (SELECT DISTINCT ON (business_id) * FROM dumped_listings WHERE no_sunday
          ORDER BY state, city, postal_code) c
    ORDER BY cool_reviews DESC, business_id
)
