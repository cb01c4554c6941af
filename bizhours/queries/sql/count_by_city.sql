SELECT state, city, count(*) AS count FROM businesses GROUP BY ALL
