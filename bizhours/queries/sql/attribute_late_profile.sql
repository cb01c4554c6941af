WITH entries AS (
    SELECT record_no, late_days, unnest(map_entries(attributes), recursive := true)
    FROM listings WHERE hours IS NOT NULL
), settings AS (
    SELECT record_no, late_days,
           key || '.' || unnest(regexp_extract_all(value, '''([^'']*)'': ([A-Za-z0-9]+)', 1)) AS attribute,
           unnest(regexp_extract_all(value, '''([^'']*)'': ([A-Za-z0-9]+)', 2)) AS setting
    FROM entries WHERE value LIKE '{%}'
    UNION
    SELECT record_no, late_days, key,
           CASE WHEN value LIKE 'u''%''' THEN value[3:-2] WHEN value LIKE '''%''' THEN value[2:-2]
                ELSE value END
    FROM entries WHERE value NOT LIKE '{%}'
)
SELECT attribute, setting, count(*) AS businesses, count(*) FILTER (late_days > 0) AS open_late,
       open_late / count(*) AS late_share
FROM settings GROUP BY attribute, setting
