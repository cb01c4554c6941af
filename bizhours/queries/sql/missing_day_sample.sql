SELECT line_id, doc ->> '$.business_id' AS business_id
FROM screened_businesses
WHERE json_type(doc, '$.business_id') = 'VARCHAR' AND json_type(doc, '$.hours') = 'OBJECT'
  AND json_type(doc, '$.hours.Sunday') IS NULL
ORDER BY line_id LIMIT 4
