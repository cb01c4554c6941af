SELECT state, city, count(*) AS listings, (sum(count(*)) OVER family)::BIGINT AS family_listings,
       first_value(city) OVER (family ORDER BY count(*) DESC, city) AS suggested_city
FROM businesses WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY state, city
WINDOW family AS (PARTITION BY state, lower(trim(regexp_replace(city, ' +', ' ', 'g'), ' ')))
QUALIFY count(*) OVER family > 1
