WITH lacking AS (
    SELECT * FROM listings WHERE state IS NOT NULL AND is_placed AND coalesce(postal_code, '') = ''
)
SELECT * FROM (SELECT DISTINCT business_id FROM lacking)
LEFT JOIN (
    SELECT DISTINCT ON (lacking.business_id) lacking.business_id, donor.postal_code, distance_m
    FROM nearby
    JOIN lacking ON lacking.record_no = a.record_no
    JOIN listings donor ON donor.record_no = b.record_no
    WHERE donor.state = lacking.state AND donor.postal_code != ''
    ORDER BY distance_m, donor.postal_code)
USING (business_id)
