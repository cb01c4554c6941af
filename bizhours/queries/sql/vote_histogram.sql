SELECT cool, count(*) AS reviews FROM reviews GROUP BY cool
