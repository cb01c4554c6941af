SELECT business_id, state, city, postal_code,
       hours['Monday'] AS hours_monday, hours['Tuesday'] AS hours_tuesday,
       hours['Wednesday'] AS hours_wednesday, hours['Thursday'] AS hours_thursday,
       hours['Friday'] AS hours_friday, hours['Saturday'] AS hours_saturday,
       hours['Sunday'] AS hours_sunday
FROM businesses WHERE hours IS NOT NULL
