SELECT state, city, postal_code, unnest(['open_seconds', 'closed_seconds']) AS measure,
       unnest([open_seconds, 604800 - open_seconds]) AS value
FROM listings WHERE hours IS NOT NULL
