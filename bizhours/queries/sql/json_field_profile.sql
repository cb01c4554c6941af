SELECT source, field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(*) / max(objects) AS share
FROM (
    SELECT source, count(*) OVER (PARTITION BY source) AS objects,
           unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS type
    FROM dump_lines WHERE doc IS NOT NULL)
GROUP BY ALL
