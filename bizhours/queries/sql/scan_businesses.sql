SELECT IF(json_type(doc, '$.business_id') = 'VARCHAR', doc ->> '$.business_id', NULL) AS business_id,
       IF(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS name,
       IF(json_type(doc, '$.address') = 'VARCHAR', doc ->> '$.address', NULL) AS address,
       IF(json_type(doc, '$.city') = 'VARCHAR', doc ->> '$.city', NULL) AS city,
       IF(json_type(doc, '$.state') = 'VARCHAR', doc ->> '$.state', NULL) AS state,
       IF(json_type(doc, '$.postal_code') = 'VARCHAR', doc ->> '$.postal_code', NULL) AS postal_code,
       try_cast((doc -> '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
       try_cast((doc -> '$.longitude')::VARCHAR AS DOUBLE) AS longitude,
       try_cast((doc -> '$.stars')::VARCHAR AS DOUBLE) AS stars,
       IF(json_type(doc, '$.review_count') LIKE '%INT',
          try_cast(doc ->> '$.review_count' AS BIGINT), NULL) AS review_count,
       IF(json_type(doc, '$.is_open') LIKE '%INT',
          try_cast(doc ->> '$.is_open' AS INTEGER), NULL) AS is_open,
       IF(json_type(doc, '$.categories') = 'VARCHAR', doc ->> '$.categories', NULL) AS categories,
       IF(json_type(doc, '$.attributes') = 'OBJECT',
          len(json_keys(doc, '$.attributes')), NULL)::INTEGER AS attribute_keys,
       IF(json_type(doc, '$.hours') = 'OBJECT',
          len(json_keys(doc, '$.hours')), NULL)::INTEGER AS hours_keys,
       IF(json_type(doc, '$.hours.Sunday') = 'VARCHAR', doc ->> '$.hours.Sunday', NULL) AS sunday
FROM screened_businesses WHERE doc IS NOT NULL
