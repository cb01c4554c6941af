SELECT day_name,
       (SELECT count(*) FROM businesses
        WHERE NOT list_contains(map_keys(hours), day_name)) AS missing_key,
       (SELECT count(*) FROM businesses
        WHERE list_contains(map_keys(hours), day_name) AND hours[day_name] IS NULL) AS null_value
FROM days
